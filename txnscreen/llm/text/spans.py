"""Text span utilities. Offsets are zero-based code point positions, and end offsets are exclusive."""

from collections.abc import Callable, Iterable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_join, concat_ws, transform

Result = TypeVar("Result")


def scan_if(
    texts: pa.Array, trigger: str, scan: Callable[[str], Result], otherwise: Result
) -> list[Result]:
    """Apply `scan` to texts that match the `trigger` regex.

    Other texts get `otherwise` and are never converted to Python strings.
    """
    results = [otherwise] * len(texts)
    for position in np.flatnonzero(
        pc.match_substring_regex(texts, trigger).to_numpy(zero_copy_only=False)
    ):
        results[position] = scan(texts[position].as_py())
    return results


def mask_spans(text: str, spans: Iterable[tuple]) -> str:
    """Replace each (kind, start, end, ...) span with `<KIND>`. Overlapping spans share the first one's mask."""
    parts, last_end = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= last_end:
            parts += text[last_end:start], f"<{kind.upper()}>"
        last_end = max(last_end, end)
    return "".join(parts) + text[last_end:]


def format_spans(spans: Column) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    items = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(items, ",")
