"""A minimal acyclic transducer from words to token ids (Mihov and Maurel, 2000), laid out for memory mapping.

Each arc consumes one byte and emits the ids common to all words that pass through it. Since ids are emitted
as early as possible, words with the same suffix and the same ids for that suffix share their trailing states.

The file is one array of little-endian 32-bit integers: the magic number, the start state and the number
of arcs; the sorted arc keys (state * 257 + label); the target states; the output offsets;
the outputs. Label 0 marks the end of a word, and label b + 1 consumes the byte b.
"""

from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from txnscreen.llm.text.words import as_lists, counts_to_offsets, get_bytes_and_offsets

_FORMAT_MAGIC = 0x4C455801
_NUM_LABELS = 257
_END_LABEL = 0

_Entry = tuple[bytes, tuple[int, ...]]
_Arc = tuple[int, tuple[int, ...], int]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Compile a mapping from words to token ids into a serialized transducer."""
    # States are keyed by their outgoing arcs, which deduplicates equivalent states. State 0 is the final state.
    states: dict[tuple[_Arc, ...], int] = {(): 0}

    def build_state(entries: list[_Entry], depth: int, num_emitted: int) -> int:
        arcs = []
        for next_byte, group in groupby(
            entries, key=lambda entry: entry[0][depth : depth + 1]
        ):
            group = list(group)
            id_prefix = commonprefix([ids for _, ids in group])
            if next_byte:
                arcs.append(
                    (
                        next_byte[0] + 1,
                        id_prefix[num_emitted:],
                        build_state(group, depth + 1, len(id_prefix)),
                    )
                )
            else:
                arcs.append((_END_LABEL, id_prefix[num_emitted:], 0))
        return states.setdefault(tuple(arcs), len(states))

    start_state = build_state(
        sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0
    )
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, _, target in arcs]
    outputs = [output for arcs in states for _, output, _ in arcs]
    sections = (
        [_FORMAT_MAGIC, start_state, len(keys)],
        keys,
        targets,
        counts_to_offsets(list(map(len, outputs))),
        *outputs,
    )
    return np.array(list(chain.from_iterable(sections)), "<i4").tobytes()


class Transducer:
    """A compiled transducer, memory-mapped so that all workers on a machine share its pages."""

    def __init__(self, path: str) -> None:
        buffer = np.asarray(np.memmap(path, "<i4", mode="r"))
        if buffer[0] != _FORMAT_MAGIC:
            raise ValueError(f"{path} is not a compiled lexicon")
        self._start = int(buffer[1])
        self.arc_count = int(buffer[2])
        section_offsets = self.arc_count, 2 * self.arc_count, 3 * self.arc_count + 1
        self._keys, self._targets, output_offsets, outputs = np.split(
            buffer[3:], section_offsets
        )
        self._outputs = as_lists(output_offsets, outputs)

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up all words in one vectorized traversal. Return a mask of accepted words and their token ids."""
        data, offsets = get_bytes_and_offsets(words)
        labels = np.insert(data.astype(np.int32) + 1, offsets[1:], _END_LABEL)
        arcs_taken = np.zeros(len(labels), np.int64)
        accepted = np.zeros(len(words), bool)

        active = np.arange(len(words) if self.arc_count else 0)
        positions = offsets[active] + active
        states = np.full(len(active), self._start, np.int32)
        while len(active):
            lookup_keys = states * _NUM_LABELS + labels[positions]
            arcs = arcs_taken[positions] = np.searchsorted(self._keys[:-1], lookup_keys)
            has_arc = self._keys[arcs] == lookup_keys
            is_end = labels[positions] == _END_LABEL
            accepted[active[has_arc & is_end]] = True
            is_active = has_arc & ~is_end
            active = active[is_active]
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]

        path_lengths = np.diff(offsets) + 1
        outputs = self._outputs.take(arcs_taken[np.repeat(accepted, path_lengths)])
        return accepted, as_lists(
            outputs.offsets.to_numpy()[counts_to_offsets(path_lengths[accepted])],
            outputs.values,
        )
