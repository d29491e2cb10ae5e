"""SHA-256 digests for comparing outputs without storing them."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema

from snapledger.llm.arrays import flatten_list_array
from snapledger.llm.chat import ChatTemplate, decode_masked_text, decode_turns
from snapledger.llm.vocabulary import Vocabulary
from snapledger.operators.arrow import portable_arrow_udf, map_batches
from snapledger.sources.scratch import stage

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss_text"}
_ROWS_PER_BATCH = 1000


def compute_token_digests(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of ``n_tokens`` and hex digests of the token ids (little-endian uint32) and their decoded text.

    A single UDF computes all fields in the Python worker that produced the ids, so they are never copied to the JVM.
    """

    @portable_arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digest_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            values, offsets = flatten_list_array(id_lists)
            texts = (
                text.decode(errors="replace").encode()
                for text in vocabulary.decoded(id_lists)
            )
            digests = {
                "n_tokens": np.diff(offsets),
                "ids_sha256": [
                    hashlib.sha256(values[a:b].astype("<u4")).hexdigest()
                    for a, b in pairwise(offsets)
                ],
                "decoded_sha256": [hashlib.sha256(text).hexdigest() for text in texts],
            }
            yield pa.record_batch(digests).to_struct_array()

    return digest_tokens(token_ids)


def _digest_parts(conv_id: object, parts: Iterator[dict]) -> dict:
    counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
        name: hashlib.sha256() for name in _DIGEST_SOURCE_COLUMNS
    }
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        for name, source_column in _DIGEST_SOURCE_COLUMNS.items():
            digests[name].update(part[source_column].encode())
    return (
        {"conv_id": conv_id}
        | counts
        | {name: digest.hexdigest() for name, digest in digests.items()}
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Decode each conversation from its token ids and loss mask into one row of counts and digests.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each turn. ``loss_chars`` and
    ``loss_sha256`` cover the text selected by the loss mask. Multipart conversations are hashed
    incrementally, one part at a time.
    """
    decoded_df = formatted_df.select(
        "*",
        decode_turns("token_ids", template).alias("turns"),
        decode_masked_text("token_ids", "loss_mask", template).alias("loss_text"),
    )
    decoded_df = decoded_df.selectExpr(
        "conv_id",
        "part",
        "n_parts",
        r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))) AS transcript",
        "loss_text",
        "CAST(size(turns) AS bigint) AS n_turns",
        "CAST(length(loss_text) AS bigint) AS loss_chars",
        "CAST(length(formatted) AS bigint) AS formatted_chars",
    )
    # Stage text only for multipart conversations; the rest are hashed in the same pass that formats and decodes them.
    is_single_part = col("n_parts") == 1
    digests = {
        name: when(is_single_part, sha2(column, 256))
        for name, column in _DIGEST_SOURCE_COLUMNS.items()
    }
    decoded_df = stage(
        decoded_df.withColumns(
            digests
            | {
                column: when(~is_single_part, col(column))
                for column in _DIGEST_SOURCE_COLUMNS.values()
            }
        )
    )
    single_part_df = decoded_df.where(is_single_part)
    single_part_df = single_part_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )
    schema = single_part_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def digest_sorted_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            _digest_parts(*conversation)
            for conversation in groupby(parts, lambda part: part["conv_id"])
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    multipart_df = (
        decoded_df.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part_df.unionByName(
        map_batches(multipart_df, digest_sorted_parts, schema)
    )
