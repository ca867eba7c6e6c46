"""A minimal acyclic finite-state transducer from words to token ids (Mihov and Maurel, CIAA 2000).

Each id is emitted on the earliest arc that determines it, and states with identical arcs are merged, so words share
both prefixes and suffixes. The arcs are stored in one Arrow table, which is read directly from a memory-mapped file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from tierhouse.llm.arrays import flatten_bytes, list_array, lengths_to_offsets

# An arc is labelled with a byte or the end-of-word marker. Its key is state * _LABELS + label.
_END, _LABELS = 256, 257
_ARCS_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.int32(), "output": pa.list_(pa.int32())}
)


def compile_transducer(ids_by_word: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build a transducer and serialize it in the Arrow IPC file format. Words are limited to a few hundred bytes."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        entries: list[tuple[tuple, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            subtree = list(group)
            prefix = (
                subtree[0][1]
                if len(subtree) == 1
                else commonprefix([ids for _, ids in subtree])
            )
            arcs.append(
                (
                    label,
                    (
                        0
                        if label == _END
                        else build_state(subtree, depth + 1, len(prefix))
                    ),
                    prefix[n_emitted:],
                )
            )
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted(((*word, _END), tuple(ids)) for word, ids in ids_by_word.items()), 0, 0
    )
    rows = [
        (state * _LABELS + label, *rest)
        for arcs, state in states.items()
        for label, *rest in arcs
    ]
    # A final sentinel row keeps binary searches in bounds and stores the start state.
    rows.append((len(states) * _LABELS, start_state, ()))

    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _ARCS_SCHEMA) as writer:
        writer.write_batch(
            pa.record_batch(
                [list(column) for column in zip(*rows, strict=True)], _ARCS_SCHEMA
            )
        )
    return sink.getvalue().to_pybytes()


class Transducer:
    """A memory-mapped transducer file. All workers on the same host share its pages."""

    def __init__(self, path: str):
        arcs = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._keys = arcs["key"].to_numpy()
        self._targets = arcs["target"].to_numpy()
        self._outputs = arcs["output"]

    @property
    def n_states(self) -> int:
        """The number of states, including the final state."""
        return int(self._keys[-1]) // _LABELS

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, or an empty list if absent. Vectorized across words, one byte per step."""
        data, offsets = flatten_bytes(words)
        labels = np.insert(data.astype(np.int64), offsets[1:], _END)
        active = np.arange(len(words))
        starts = offsets[:-1] + active
        states = np.full(len(words), self._targets[-1])
        is_accepted = np.zeros(len(words), bool)
        transitions = []
        for depth in count():
            label = labels[starts[active] + depth]
            keys = states.astype(np.int64) * _LABELS + label
            arcs = np.searchsorted(self._keys, keys)
            has_arc = self._keys[arcs] == keys
            transitions.append(np.stack([active[has_arc], arcs[has_arc]]))
            is_accepted[active[has_arc & (label == _END)]] = True
            can_advance = has_arc & (label != _END)
            active = active[can_advance]
            states = self._targets[arcs[can_advance]]
            if not len(active):
                break

        path = np.concatenate(transitions, axis=1)
        path = path[:, is_accepted[path[0]]]
        word_indices, arc_indices = path[:, np.argsort(path[0], kind="stable")]
        outputs = self._outputs.take(arc_indices)
        lengths = np.bincount(
            word_indices, outputs.value_lengths().to_numpy(), len(words)
        )
        return list_array(outputs.flatten(), lengths_to_offsets(lengths))
