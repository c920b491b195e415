"""Token ids in Parquet files made for selective reads.

Documents lie in ascending order of id. Their ids are list columns: dictionary encoding packs them
into as many bits as the vocabulary needs, while the document columns beside them use delta encoding. Small pages
with page indexes let a reader fetch the tokens of a few documents, or the document
columns alone, without reading the rest.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shopmetrics.llm.chunk_encoding import ChunkEncoder
from shopmetrics.llm.grouping import block_offsets
from shopmetrics.llm.text_arrays import pieces

GROUP_BYTES = 2 << 20
ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 128 << 10
PAGE_ROWS = 2_000
ID_TYPE = np.dtype("<u4")
TOGETHER = 500
FULL_STOP = re.compile(rb"\.(?<=[A-Za-z]\.)(?=\s)")
COMMA = re.compile(rb",(?<=[A-Za-z],)(?=\s)")


@functools.lru_cache(maxsize=1)
def text_encoder(tokenizer: str, special_as_text: bool = False) -> ChunkEncoder:
    """One encoder for each Python worker, kept between tasks.

    The tokenizer drops white space and never joins what it separates, so the words of a text are
    encoded one by one. With ``special_as_text``, special tokens that a text spells out are ordinary text.
    """
    model = Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = special_as_text
    vocabulary = model.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    ignores_case = model.normalizer is not None and model.normalizer.normalize_str("A") == "a"

    def split(text: bytes) -> list[bytes]:
        """Words, without the full stop or comma after a letter, which is a token of its own."""
        # Some letters compose with a mark of U+0300 to U+037F in lower case only. Special tokens
        # such as <|endoftext|> are known in lower case only.
        if ignores_case and b"<|" not in text and b"\xcc" not in text and b"\xcd" not in text:
            text = text.lower()
        return COMMA.sub(b" ,", FULL_STOP.sub(b" .", text)).split()

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype=ID_TYPE) for e in model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(words: list[bytes]) -> list[bytes]:
        """Words of letters are encoded many as one text, which is cut where a token ends a word."""
        words = list(map(bytes.decode, words))
        letters = list(filter(str.isalpha, words))
        parts = [letters[i:i + TOGETHER] for i in range(0, len(letters), TOGETHER)]
        found = {}
        for part, ids in zip(parts, ids_of([" ".join(part) for part in parts])):
            ends = ((np.flatnonzero(ends_word[ids]) + 1) * 4).tolist()
            if len(ends) == len(part):
                data = ids.tobytes()
                found.update(zip(part, [data[i:j] for i, j in zip([0, *ends], ends)]))
        others = [word for word in words if word not in found]
        found.update(zip(others, map(np.ndarray.tobytes, ids_of(others))))
        return [found[word] for word in words]

    return ChunkEncoder(split, encode)


def encode_words(docs: DataFrame, tokenizer: str, end_id: int | None, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``tokens``, an array of ids, ended by ``end_id`` if one is given.

    ``tokenizer`` is the JSON definition of a tokenizer that drops white space. No special tokens
    are added; a null or empty text has none but the end. Another column named ``tokens`` is replaced.
    """
    kept = [f for f in docs.schema.fields if f.name != text and f.name.lower() != "tokens"]
    schema = T.StructType([*kept, T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    end = b"" if end_id is None else int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for first, last, _, _ in pieces(batch.column(text_at), GROUP_BYTES):
                part = batch.slice(first, last - first)
                ids = [own + end for own in encoder(t or b"" for t in part.column(text_at).cast(pa.binary()).to_pylist())]
                ends = np.cumsum([0, *(len(own) // 4 for own in ids)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in kept_at] + [pa.ListArray.from_arrays(ends, flat)], names=schema.names)

    text_at = docs.columns.index(text)
    kept_at = [docs.columns.index(f.name) for f in kept]
    return docs.mapInArrow(encode, schema)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text and write ``(id, n_tokens, tokens)`` in ascending order of id, null first.

    Each file holds a range of ids. ``n_tokens`` counts the end id too.
    """
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    (encode_words(ordered, tokenizer, end_id)
     .select("id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")
     .write.option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.enable.dictionary#id", "false")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.page.row.count.limit", PAGE_ROWS)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """The stored rows, or those with ids from ``first`` to ``last``, which selects pages by their index."""
    rows = spark.read.parquet(path)
    if first is not None:
        rows = rows.where(F.col("id") >= first)
    if last is not None:
        rows = rows.where(F.col("id") <= last)
    return rows


def token_layout(spark: SparkSession, path: str) -> DataFrame:
    """``(id, start, n_tokens, ids_crc32)`` of every stored document.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit integers. Totals of files are put in sequence; within a file its own rows are.
    """
    stored = spark.read.parquet(path).select("id", "n_tokens", "tokens", F.col("_metadata.file_path").alias("file"))
    schema = "id long, n_tokens long, file string, ids_crc32 long"

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            ids = memoryview(lists.values.to_numpy().astype(ID_TYPE, copy=False)).cast("B")
            ends = (lists.offsets.to_numpy() * 4).tolist()
            sums = [zlib.crc32(ids[i:j]) for i, j in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").cast(pa.int64()), batch.column("n_tokens"), batch.column("file"),
                 pa.array(sums, type=pa.int64())], names=["id", "n_tokens", "file", "ids_crc32"])

    files = (spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.min(F.struct(F.col("id").isNotNull(), "id")).alias("place"), F.sum("n_tokens").alias("total")))
    offsets = files.select("file", block_offsets(files, [], "place", "total").alias("before"))
    earlier = Window.partitionBy("file").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    return (stored.mapInArrow(checksum, schema).join(offsets, "file")
            .select("id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start"),
                    "n_tokens", "ids_crc32"))
