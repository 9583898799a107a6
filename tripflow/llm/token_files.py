"""Write token ids of a corpus as compact files in document order, and read them back.

A corpus of token files has two folders. ``codes`` lists the code length of each
token id. ``documents`` has one record per document: its number of ids, its
Huffman-coded bits and the bit offset of every block of ids. The records are
sorted by ``doc_id`` over numbered folders ``file=0, 1, ...``.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.batches import text_udf
from tripflow.llm.bpe import byte_alphabet
from tripflow.llm.huffman import BLOCK, Codebook, code_lengths

# How byte-level BPE cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Ids decoded side by side in one go.
DECODE_IDS = 2_000_000


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE tokenizer file; special tokens in a text keep their ids."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    value = {c: b for b, c in enumerate(byte_alphabet())}
    ranks = {bytes(value[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def whole_tokenizer(path: str) -> Tokenizer:
    """The same tokenizer in its own library: slower, but without a limit on runs of white space."""
    return Tokenizer.from_file(path)


def encode_text(text: str, path: str) -> np.ndarray:
    """The ids of one text."""
    try:
        return byte_encoder(path).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:
        return np.array(whole_tokenizer(path).encode(text, add_special_tokens=False).ids, dtype="<u4")


def token_ids(text: Column, path: str, end_id: int) -> Column:
    """The ids of each text and ``end_id``, as little-endian unsigned 32-bit integers in one binary value."""

    def encode(texts: list[str]) -> list[bytes]:
        end = end_id.to_bytes(4, "little")
        return [encode_text(t, path).tobytes() + end for t in texts]

    return text_udf(encode, pa.binary(), "binary")(text)


def stored_ids(value: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype="<u4")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, dtype=np.int64)
    for batch in batches:
        for group in np.array_split(np.arange(len(batch)), len(batch) // 1000 + 1):
            found = np.bincount(np.concatenate([np.zeros(0, "<u4"), *[stored_ids(batch["ids"][int(i)]) for i in group]]).astype(np.int64))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[: len(found)] += found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"id": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})


def file_number(ids: DataFrame, files: int) -> Column:
    """Number of the file for each ``doc_id``: ranges of about equal numbers of documents, null first."""
    cuts = ids.select(F.percentile_approx("doc_id", [i / files for i in range(1, files)], 100 * files)).first()[0]
    cuts = sorted(set(cuts or []))
    # The place among sorted cuts, found by halving.
    def place(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col("doc_id") > cuts[middle], place(middle + 1, high)).otherwise(place(low, middle))

    return place(0, len(cuts)).cast("int")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) into the new folder ``folder``; a null text has only the end id.

    ``tokenizer`` is a byte-level BPE file that every executor can read. Each text is tokenized once.
    """
    spark = docs.sparkSession
    (docs.select("doc_id", token_ids(docs["text"], tokenizer, end_id).alias("ids"))
     .write.option("compression", "zstd").parquet(f"{folder}/ids"))
    ids = spark.read.parquet(f"{folder}/ids")
    found = ids.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in found), default=0) + 1, dtype=np.int64)
    for r in found:
        counts[r["id"]] = r["n"]
    lengths = code_lengths(counts)
    (spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths.tolist()) if n], "id long, length int")
     .coalesce(1).write.parquet(f"{folder}/codes"))
    record = pa.struct([("n", pa.int64()), ("offsets", pa.list_(pa.int64())), ("bits", pa.binary())])

    def encode(values: pa.Array) -> pa.Array:
        book = Codebook(lengths)
        out = []
        for value in values:
            symbols = stored_ids(value)
            bits, offsets = book.encode(symbols)
            out.append({"n": len(symbols), "offsets": offsets, "bits": bits})
        return pa.array(out, type=record)

    encode.__annotations__ = {"values": pa.Array, "return": pa.Array}
    coder = F.arrow_udf(encode, "struct<n:bigint,offsets:array<bigint>,bits:binary>")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ids.select("doc_id", file_number(ids, files).alias("file"), coder("ids").alias("coded"))
     .repartitionById(files, F.col("file"))
     .sortWithinPartitions("file", "doc_id")
     .select("file", "doc_id", F.monotonically_increasing_id().alias("place"), "coded.*")
     .write.partitionBy("file").option("compression", "none").parquet(f"{folder}/documents"))


def decode_records(book: Codebook, counts: np.ndarray, offsets: list[np.ndarray], bits: list[bytes]) -> list[np.ndarray]:
    """The ids of each record, all blocks of all records decoded side by side."""
    sizes = np.array([len(b) for b in bits], dtype=np.int64)
    starts = (np.cumsum(sizes) - sizes) * 8
    places = np.concatenate([o + s for o, s in zip(offsets, starts, strict=True)])
    full = [np.minimum(BLOCK, n - BLOCK * np.arange(len(o))) for n, o in zip(counts.tolist(), offsets, strict=True)]
    return np.split(book.decode(b"".join(bits), places, np.concatenate(full)), np.cumsum(counts)[:-1])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each document, from the files alone.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of the decoded ids
    as little-endian unsigned 32-bit integers.
    """
    found = spark.read.parquet(f"{folder}/codes").collect()
    lengths = np.zeros(max((r["id"] for r in found), default=0) + 1, dtype=np.uint8)
    for r in found:
        lengths[r["id"]] = r["length"]

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(lengths)
        for batch in batches:
            counts = batch["n"].to_numpy()
            group = np.cumsum(counts) // DECODE_IDS
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(counts)]
            sums: list[int] = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b:
                    offsets = [x.values.to_numpy() for x in batch["offsets"][a:b]]
                    ids = decode_records(book, counts[a:b], offsets, batch["bits"][a:b].to_pylist())
                    sums += [zlib.crc32(x.astype("<u4").tobytes()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["doc_id"], batch["place"], batch["n"], pa.array(sums, pa.int64())],
                ["file", "doc_id", "place", "n_tokens", "ids_crc32"])

    schema = "file int, doc_id long, place long, n_tokens long, ids_crc32 long"
    files = spark.read.schema("doc_id long, place long, n long, offsets array<bigint>, bits binary, file int").parquet(
        f"{folder}/documents")
    docs = files.mapInArrow(checksums, schema)
    lengths_by_file = files.groupBy("file").agg(F.sum("n").alias("all"))
    before = lengths_by_file.select(
        "file", (F.sum("all").over(Window.orderBy("file")) - F.col("all")).alias("before"))
    in_file = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place")) - F.col("n_tokens")
    return (docs.withColumn("in_file", in_file).join(F.broadcast(before), "file")
            .select("doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32"))
