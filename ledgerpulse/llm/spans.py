"""Redact detected text spans, each given as a `kind` and a code point range `[start, end)`."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ledgerpulse.llm.runtime import apply_text_udf

SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"


def redact_spans(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`.

    Spans must be sorted by start. Overlapping spans are merged under the first span's placeholder.
    Null text becomes an empty string.
    """
    return apply_text_udf(_redact_batch, "string", text, spans)


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    has_spans = pc.greater(pc.list_value_length(spans), 0).fill_null(False)
    redacted = map(
        _redact_text,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(list(redacted), pa.string()))


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
