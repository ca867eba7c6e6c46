"""DuckDB reference queries for the jobs in :mod:`tierhouse.llm.jobs` that can be expressed in SQL."""

EXACT_NEIGHBOURS = """
    WITH quantized AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
        FROM quantized q JOIN quantized v ON v.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5
"""

TEXTS_WITHOUT_BOILERPLATE = """
    WITH lines AS (
        SELECT doc_id, source, number, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
        FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, number)
    ), widespread AS (
        SELECT trimmed FROM lines WHERE trimmed <> '' GROUP BY trimmed HAVING count(DISTINCT [source]) >= 5
    ), judged AS (
        SELECT *, trimmed IN (FROM widespread) AS goes FROM lines
    )
    SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed_lines,
           CASE WHEN count(line) > 0
                THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') END AS text
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
