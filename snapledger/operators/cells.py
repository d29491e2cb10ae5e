"""Parse tab-separated snapshot lines into named fields, one Arrow batch at a time.

Field names vary between files, so built-in functions would need higher-order functions over
arrays, which Spark interprets element by element. These vectorized kernels take a fraction of that time.
They only split and concatenate text; all rules about values are Spark expressions in `parsing`.
"""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from snapledger.functions.text import WHITESPACE
from snapledger.operators.arrow import map_batches
from snapledger.spec import RecordSpec

FieldArrays = dict[str, pa.Array]

_ADDED_COLUMNS_SCHEMA = "surplus int, has_record boolean, picked array<string>, encoded string, other_members string"


def _clean_cells(cells: pa.Array) -> pa.Array:
    """Strip surrounding quotes, then whitespace. Empty cells and cells holding only a NUL character become null."""
    stripped = pc.utf8_trim(pc.ascii_trim(cells, '"'), WHITESPACE)
    return pc.if_else(
        pc.or_(pc.equal(stripped, ""), pc.equal(cells, "\0")), None, stripped
    )


def _split_into_columns(
    header_line: str, lines: pa.Array, spec: RecordSpec
) -> tuple[np.ndarray, np.ndarray, FieldArrays]:
    """Return each line's extra cell count, whether it holds a record, and the non-empty columns by header name."""
    names = [
        (name or "").lower()
        for name in _clean_cells(pa.array(header_line.split("\t"))).to_pylist()
    ]
    split_lines = pc.split_pattern(lines.cast(pa.string()), "\t")
    cells = _clean_cells(split_lines.flatten())
    offsets = split_lines.offsets.to_numpy()
    extra_cell_counts = np.diff(offsets) - len(names)
    has_record = np.isin(extra_cell_counts, (0, *spec.stray_cell_counts))

    fields = {}
    for index, name in enumerate(names):
        cell_indices = (
            offsets[:-1]
            + index
            + (extra_cell_counts if index >= spec.stray_cell_index else 0)
        )
        column = cells.take(pa.array(cell_indices, mask=~has_record))
        fields[name] = pc.coalesce(column, fields[name]) if name in fields else column
    return (
        extra_cell_counts,
        has_record,
        {
            name: fields[name]
            for name in sorted(fields)
            if fields[name].null_count < len(lines)
        },
    )


def _concat_strings(columns: list[pa.Array], num_rows: int) -> pa.Array:
    return pc.binary_join_element_wise(
        pa.nulls(num_rows, pa.string()), *columns, "", null_handling="replace"
    )


def _encode_length_prefixed(name: str, values: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        f"{len(name)}:{name}", pc.utf8_length(values).cast(pa.string()), ":", values, ""
    )


def _encode_json_member(name: str, values: pa.Array) -> pa.Array:
    codes = np.frombuffer(values.buffers()[2], np.uint8)
    for code in np.unique(
        codes[(codes < ord(" ")) | (codes == ord('"')) | (codes == ord("\\"))]
    )[::-1]:
        # Descending order escapes the backslash first, so the backslashes added by other escapes aren't doubled.
        values = pc.replace_substring(values, chr(code), json.dumps(chr(code))[1:-1])
    return pc.binary_join_element_wise(
        f'{json.dumps(name, ensure_ascii=False)}:"', values, '",', ""
    )


def _columns_to_list_array(columns: list[pa.Array], num_rows: int) -> pa.Array:
    row_major_indices = (
        np.arange(len(columns) * num_rows).reshape(-1, num_rows).T.ravel()
    )
    values = (
        pa.chunked_array(columns, pa.string()).combine_chunks().take(row_major_indices)
    )
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * len(columns), values
    )


def parse_tsv_lines(
    lines: DataFrame,
    spec: RecordSpec,
    picked: Sequence[str],
    encode: bool,
    keep_others: bool,
) -> DataFrame:
    """Parse each ``line`` against its header, splitting both on every tab, even inside quotes.

    The header is the row's ``header_line``, or is looked up by the ``layout`` id that `parsing.with_headers` assigns.
    Header names are lowercased. For duplicate names, the last non-null cell is used.

    Returns:
        The input columns except ``layout`` and ``header_line``, plus:

        * ``surplus``: the line's cell count minus the header's.
        * ``has_record``: whether the line matches its header, possibly after dropping extra cells.
        * ``picked``: the values of the ``picked`` fields, in the requested order.
        * ``encoded``, if ``encode`` is set: the names and values of all fields except the time field, sorted
          by name, each prefixed with its length and a colon.
        * ``other_members``, if ``keep_others`` is set: the remaining fields as JSON members, each followed by a comma.
    """
    if "layout" not in lines.columns:
        lines = lines.select("*", lit(0).alias("layout", metadata={"headers": []}))
    passthrough_schema = lines.drop("layout", "header_line").schema
    headers = lines.schema["layout"].metadata["headers"]
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)

    def parse_batch(header_line: str, batch: pa.RecordBatch) -> pa.RecordBatch:
        extra_cell_counts, has_record, fields = _split_into_columns(
            header_line, batch["line"], spec
        )
        num_rows = batch.num_rows
        picked_columns = [
            fields.get(name, pa.nulls(num_rows, pa.string())) for name in picked
        ]
        encoded = [
            _encode_length_prefixed(n, v)
            for n, v in fields.items()
            if encode and n != spec.time_field
        ]
        other_members = [
            _encode_json_member(n, v)
            for n, v in fields.items()
            if keep_others and n not in picked
        ]
        added_columns = [
            extra_cell_counts,
            has_record,
            _columns_to_list_array(picked_columns, num_rows),
            _concat_strings(encoded, num_rows),
            _concat_strings(other_members, num_rows),
        ]
        return pa.record_batch(
            batch.columns + added_columns, passthrough_schema.names + added_schema.names
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layout_id in set(batch["layout"].unique().to_pylist()) - {0}:
                yield parse_batch(
                    headers[layout_id - 1],
                    batch.select(passthrough_schema.names).filter(
                        pc.equal(batch["layout"], layout_id)
                    ),
                )
            for header_line in batch["header_line"].drop_null().unique().to_pylist():
                yield parse_batch(
                    header_line,
                    batch.select(passthrough_schema.names).filter(
                        pc.equal(batch["header_line"], header_line)
                    ),
                )

    return map_batches(
        lines,
        parse_batches,
        StructType(passthrough_schema.fields + added_schema.fields),
    )
