"""Write flat token files and count tokens per document without an index.

A token file is a sequence of little-endian unsigned integers in which a separator id ends each
document. Tasks access the files through Arrow, so they can be on a shared mount, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    size,
    substr,
)

from cargolens.errors import ConflictError
from cargolens.llm.batches import sanitize_text, to_list_array, slice_by_bytes
from cargolens.llm.bpe import Tokenizer
from cargolens.llm.columns import column
from cargolens.sources.files import Folder
from cargolens.sources.scratch import materialize

BLOCK_TOKENS = 2**22


class TokenFormat(NamedTuple):
    """Token file encoding: the document separator id and the number of bytes per id."""

    separator: int
    width: int = 2

    @property
    def dtype(self) -> str:
        return f"<u{self.width}"


def select_token_format(tokenizer: Tokenizer) -> TokenFormat:
    """Return the narrowest format for a vocabulary, using its first free id as the separator."""
    return TokenFormat(
        tokenizer.first_free_id, 2 if tokenizer.first_free_id < 2**16 else 4
    )


def count_tokens(
    spark: SparkSession,
    folder: str,
    layout: TokenFormat,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return `file`, `ordinal`, `start` and `n_tokens` for each document in a folder's token files.

    Blocks are scanned for separators independently. A prefix scan over one row per block then
    computes the number of preceding documents and the end position of the last one, so documents
    may span any number of blocks.

    Counts exclude the separator, so consecutive separators delimit an empty document. Tokens after
    a file's last separator form a document with `terminated` set to false. Empty files and folders
    produce no rows. A file that ends in the middle of an id fails the job.
    """
    root = Folder(spark, folder).path
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    block_bytes = block_tokens * layout.width
    blocks_df = files_df.filter("length > 0").select(
        substr("path", lit(len(root) + 2)).alias("file"),
        explode(sequence(lit(0), col("length") - 1, lit(block_bytes))).alias("offset"),
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scanned_df = materialize(
        blocks_df.repartition(num_partitions, "file", "offset").mapInArrow(
            partial(_scan_blocks, root=root, layout=layout, block_bytes=block_bytes),
            "file string, offset long, ends array<long>, file_tokens long",
        )
    )
    file_window = Window.partitionBy("file").orderBy("offset")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_df = scanned_df.select(
        "file",
        "offset",
        coalesce(F.sum(size("ends")).over(preceding_window), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max(array_max("ends")).over(preceding_window), lit(-1)).alias(
            "end_before"
        ),
    )
    document_spans = expr("""inline(transform(ends, (stop, place) -> struct(
            documents_before + place AS ordinal,
            coalesce(get(ends, place - 1), end_before) + 1 AS start,
            stop AS stop)))""")
    documents_df = scanned_df.join(prefix_df, ["file", "offset"]).select(
        "file", "file_tokens", document_spans
    )
    return documents_df.selectExpr(
        "file",
        "ordinal",
        "start",
        "stop - start AS n_tokens",
        "stop < file_tokens AS terminated",
    )


def _scan_blocks(
    batches: Iterator[pa.RecordBatch], root: str, layout: TokenFormat, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = _resolve_filesystem(root)
    for block in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{folder}/{block['file']}") as source:
            file_tokens, trailing_bytes = divmod(source.size(), layout.width)
            if trailing_bytes:
                raise ValueError(f"{block['file']} ends in the middle of a token id")
            tokens = np.frombuffer(
                source.read_at(block_bytes, block["offset"]), layout.dtype
            )
        token_offset = block["offset"] // layout.width
        ends = token_offset + np.flatnonzero(tokens == layout.separator)
        if token_offset + len(tokens) == file_tokens and tokens[-1] != layout.separator:
            ends = np.append(ends, file_tokens)
        values = [
            [block["file"]],
            [block["offset"]],
            to_list_array([ends]),
            [file_tokens],
        ]
        yield pa.record_batch(values, ["file", "offset", "ends", "file_tokens"])


def write_token_files(
    docs_df: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write one token file per partition to a new folder, using `select_token_format(tokenizer)`.

    Returns each row's `doc_id`, `file` and `ordinal` within that file. Null text becomes an empty
    document, long texts and duplicate rows are all written, and other columns are ignored. Empty
    input writes no tokens. Each file is renamed to its final name only when complete, and a
    retried task rewrites the same file.
    """
    target = Folder(docs_df.sparkSession, folder)
    if target.exists():
        raise ConflictError(f"{target.path} already exists")
    root = target.path
    layout = select_token_format(tokenizer)
    make_codec = tokenizer.make_codec
    filesystem, path = _resolve_filesystem(root)
    filesystem.create_dir(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, docs_written = make_codec(), 0
        file_name = f"tokens-{TaskContext.get().partitionId():06d}.bin"
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as sink:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_by_bytes(batch["text"])
            ):
                for text in chunk["text"].to_pylist():
                    sink.write(
                        np.append(codec.encode(text), layout.separator).astype(
                            layout.dtype
                        )
                    )
                locations = [
                    pa.repeat(file_name, len(chunk)),
                    np.arange(docs_written, docs_written + len(chunk)),
                ]
                yield pa.record_batch(
                    [chunk["doc_id"], *locations], ["doc_id", "file", "ordinal"]
                )
                docs_written += len(chunk)
        filesystem.move(temp_path, f"{path}/{file_name}")

    input_df = docs_df.select(
        column(id_column), sanitize_text(column(text_column))
    ).toDF("doc_id", "text")
    schema = f"doc_id {input_df.schema['doc_id'].dataType.simpleString()}, file string, ordinal long"
    return materialize(
        input_df.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, schema
        )
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow filesystem and path."""
    scheme, location = path.split(":", 1)
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
