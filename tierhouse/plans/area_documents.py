"""Queries on collections of population and report documents, whose fields can be missing, null or of any type."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse.model import SHARES
from tierhouse.operators.documents import describe_fields, to_table, typed_columns
from tierhouse.operators.find import find, find_each
from tierhouse.plans.cold_path import POPULATION_FIELDS
from tierhouse.sources.json import explode_texts
from tierhouse.sources.snapshots import Snapshot

# Area fields are single-valued. An array indicates bad data, so its elements are not matched.
_find_areas = partial(find, search_arrays=False)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("population_documents")


def collection_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path in the collection with its observed types and their counts."""
    return describe_fields(_load_documents(spark, data_dir))


def collection_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the collection into a table, inferring the schema from all documents."""
    return to_table(_load_documents(spark, data_dir))


def find_filter_project_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return populated areas with at least 30% poverty, by descending poverty rate and then ascending population."""
    output_schema = StructType.fromDDL(
        "population_size double, poverty_rate double, median_household_income double"
    )
    areas_df = _find_areas(
        _load_documents(spark, data_dir),
        conditions={"poverty_rate": {"$gte": 30}, "population_size": {"$gt": 0}},
        projection=dict.fromkeys(output_schema.names, 1),
        sort=[("poverty_rate", -1), ("population_size", 1)],
    )
    return areas_df.select("doc_id", *typed_columns(output_schema), "sort_position")


def find_conditions_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full documents for areas with high unemployment, or with high poverty and a low college degree rate.

    Areas known to have a small population or a high income are excluded.
    """
    conditions = {
        "$or": [
            {"unemployment_rate": {"$gt": 0.15}},
            {
                "$and": [
                    {"poverty_rate": {"$gte": 25}},
                    {"college_degree_rate": {"$lt": 0.2}},
                ]
            },
        ],
        "$nor": [
            {"population_size": {"$lte": 1000}},
            {"median_personal_income": {"$gt": 40000}},
        ],
        "median_household_income": {"$not": {"$gt": 50000}},
    }
    return _find_areas(_load_documents(spark, data_dir), conditions).select(
        "doc_id", "doc_text"
    )


def find_exclusion_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return economic metrics, excluding areas with zero population or a placeholder for the poverty rate."""
    areas_df = _find_areas(
        _load_documents(spark, data_dir),
        conditions={
            "poverty_rate": {"$nin": ["-", "NA"]},
            "population_size": {"$ne": 0},
        },
        projection=dict.fromkeys(["_id", "area", "notes", *SHARES], 0),
    )
    output_schema = StructType(
        [field for field in POPULATION_FIELDS if field.name not in SHARES]
    )
    return areas_df.select(*typed_columns(output_schema))


def find_nested_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the poverty rates of urban and suburban areas named 'North ...' or 'South ...'."""
    output_schema = StructType.fromDDL(
        "`area.name` string, `area.state` string, poverty_rate double"
    )
    areas_df = _find_areas(
        _load_documents(spark, data_dir),
        conditions={
            "area.kind": {"$in": ["urban", "suburban"]},
            "area.name": {"$regex": "^(North|South) "},
        },
        projection=dict.fromkeys(output_schema.names, 1),
    )
    return areas_df.select("doc_id", *typed_columns(output_schema))


def find_missing_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents with no household income, labeled by whether it is absent, null or a placeholder."""
    missing_conditions = {
        "absent": {"$exists": False},
        "null_or_absent": {"$eq": None},
        "explicit_null": {"$exists": True, "$eq": None},
        "token": "NA",
    }
    filters = {
        name: {"median_household_income": condition}
        for name, condition in missing_conditions.items()
    }
    return find_each(_load_documents(spark, data_dir), filters, search_arrays=False)


def find_sort_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all documents by household income: missing or null first, then numbers, then strings."""
    sorted_df = _find_areas(
        _load_documents(spark, data_dir), sort=[("median_household_income", 1)]
    )
    return sorted_df.select("doc_id", "doc_text", "sort_position")


def find_arrays_and_subdocuments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match landed reports on a single tag, the full tags array, or the review subdocument."""
    filters = {
        "has_item": {"tags": "night"},
        "lacks_item": {"tags": {"$exists": True, "$ne": "night"}},
        "whole_array": {"tags": {"$in": [["traffic stop"], ["night", "call-out"]]}},
        "subdocument": {
            "$or": [
                {"review": {"stage": "open", "round": 1}},
                {"review": {"stage": "closed"}},
            ]
        },
    }
    reports_df = explode_texts(Snapshot(spark, data_dir).table("stream_files"))
    return find_each(
        reports_df.select("file_name", "item_no", reports_df["item"].alias("doc_text")),
        filters,
    )
