"""Read and write compact binary files of token ids, in document order.

A folder contains shard files and ``manifest.json``, which lists them in order. A shard is a
sequence of blocks, each covering a few megabytes of text. All numbers are little-endian::

    header    "SVB1", then uint32 counts of documents, distinct ids, control and data bytes
    doc_ids   int64 per document
    has_id    one byte per document, 0 where the id is null
    lengths   uint32 token count per document
    ranking   uint32 per distinct id, by descending frequency
    control   Stream VByte control bytes for each token's frequency rank
    data      Stream VByte data bytes for those ranks

The 256 most frequent ids therefore take 1.25 bytes per token. Ranks are computed per block, which
adapts to changes in language or source and lets the corpus be tokenized and written in one pass.
"""

import json
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from wearwatch.llm import vbyte
from wearwatch.llm.tasks import split_batches, broadcast_model
from wearwatch.llm.tokenizing import DocumentEncoder
from wearwatch.llm.words import unflatten_bytes, lengths_to_offsets
from wearwatch.session import shuffle_partitions, small_arrow_batches
from wearwatch.sources.folders import qualify_uri
from wearwatch.sources.tables import small_table

MANIFEST = "manifest.json"

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4s4I"


@dataclass(frozen=True)
class Block:
    """The ids, token counts and concatenated tokens of a batch of consecutive documents."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray

    def write(self, file: BinaryIO) -> None:
        """Append the block to a shard."""
        counts = np.bincount(self.tokens)
        ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        rank_by_id = np.zeros(len(counts), np.uint32)
        rank_by_id[ranking] = np.arange(len(ranking))
        control, data = vbyte.encode(rank_by_id.take(self.tokens))
        sections = (self.lengths.astype("<u4"), ranking.astype("<u4"), control, data)
        file.write(struct.pack(_HEADER_FORMAT, _MAGIC, *map(len, sections)))
        file.write(self.doc_ids.fill_null(0).to_numpy().astype("<i8"))
        file.write(self.doc_ids.is_valid().to_numpy(zero_copy_only=False).astype("u1"))
        for section in sections:
            file.write(section)


def read_blocks(file: BinaryIO) -> Iterator[Block]:
    """Decode an open shard. Raises ``ValueError`` on an invalid header or a truncated block."""

    def read_section(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(file.read(count * np.dtype(dtype).itemsize), dtype, count)

    header_size = struct.calcsize(_HEADER_FORMAT)
    while header := file.read(header_size):
        if len(header) < header_size or not header.startswith(_MAGIC):
            raise ValueError("not a block of tokens")
        _, n_docs, n_ranked, n_control, n_data = struct.unpack(_HEADER_FORMAT, header)
        doc_ids = read_section("<i8", n_docs)
        has_id = read_section("u1", n_docs)
        lengths = read_section("<u4", n_docs).astype(np.int64)
        ranking = read_section("<u4", n_ranked)
        ranks = vbyte.decode(
            read_section("u1", n_control), read_section("u1", n_data), lengths.sum()
        )
        yield Block(pa.array(doc_ids, mask=has_id == 0), lengths, ranking.take(ranks))


def write_token_files(
    docs_df: DataFrame, encoder: DocumentEncoder, folder: str, shards: int | None = None
) -> None:
    """Tokenize ``docs_df`` (``doc_id``, ``text``) and write it to a new or empty ``folder``.

    Documents are sorted by ascending ``doc_id`` (nulls first), then by text. Duplicate rows are
    kept. A null or empty text is encoded as just the end id. Writes at most ``shards`` shard
    files, by default one per shuffle partition. Other columns are ignored.

    Each shard is written to a temporary path and renamed on completion, and the manifest is
    written last, so readers never see partial output from a retried task or an aborted job.
    """
    uri = qualify_uri(docs_df.sparkSession, folder)
    fs, root = FileSystem.from_uri(uri)
    if fs.get_file_info(FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
    fs.create_dir(root)
    sorted_df = (
        docs_df.selectExpr("BIGINT(doc_id) AS doc_id", "text")
        .repartitionByRange(
            shards or shuffle_partitions(docs_df.sparkSession), "doc_id"
        )
        .sortWithinPartitions("doc_id", "text")
    )
    shards_df = sorted_df.mapInArrow(
        partial(_write_shard, broadcast_model(encoder), uri),
        "file string, n_docs long, n_tokens long",
    )
    with small_arrow_batches(docs_df.sparkSession):
        entries = [shard.asDict() for shard in sorted(shards_df.collect())]
    tmp_path = _temp_path(root)
    with fs.open_output_stream(tmp_path) as file:
        file.write(
            json.dumps({"end_id": encoder.end_id, "shards": entries}, indent=1).encode()
        )
    fs.move(tmp_path, f"{root}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is a binary column with one
    little-endian uint32 per token, readable with ``numpy.frombuffer``.
    """
    uri = qualify_uri(spark, folder)
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as file:
        entries = json.loads(file.read())["shards"]
    offsets = lengths_to_offsets([shard["n_tokens"] for shard in entries]).tolist()
    rows = [(shard["file"], *offsets[i : i + 2]) for i, shard in enumerate(entries)]
    shards_df = small_table(spark, rows, "file string, start long, end long")
    return shards_df.repartition(max(len(rows), 1)).mapInArrow(
        partial(_read_shards, uri), "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    encoder: Broadcast, uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = split_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    fs, root = FileSystem.from_uri(uri)
    shard = {
        "file": f"tokens-{TaskContext.get().partitionId():07}.svb",
        "n_docs": 0,
        "n_tokens": 0,
    }
    tmp_path = _temp_path(root)
    with fs.open_output_stream(tmp_path) as file:
        for chunk in chain([first_chunk], chunks):
            tokens, lengths = encoder.value.encode(chunk["text"])
            Block(chunk["doc_id"], lengths, tokens).write(file)
            shard["n_docs"] += len(lengths)
            shard["n_tokens"] += len(tokens)
    fs.move(tmp_path, f"{root}/{shard['file']}")
    yield pa.RecordBatch.from_pylist([shard])


def _read_shards(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = shard["start"]
        with fs.open_input_stream(f"{root}/{shard['file']}") as file:
            for block in read_blocks(file):
                offsets = lengths_to_offsets(block.lengths)
                ids = unflatten_bytes(block.tokens, offsets * 4)
                columns = [block.doc_ids, start + offsets[:-1], block.lengths, ids]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += len(block.tokens)
        if start != shard["end"]:
            raise ValueError(
                f"{shard['file']} does not have the tokens that the manifest lists"
            )


def _temp_path(root: str) -> str:
    return f"{root}/_draft-{uuid.uuid4().hex}"
