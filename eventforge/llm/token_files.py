"""Token-id files: flat unsigned integers beside 64-bit document offsets.

A training job reads token ids by position, so they are kept as plain binary
arrays that can be memory-mapped.  Documents are written in ascending
``doc_id`` order, cut into parts of neighbouring ids.  Part ``00007`` consists of

* ``00007.bin``: all its token ids, 16 bits each if the vocabulary allows, else 32,
* ``00007.idx``: one 64-bit offset per document into that array, and its end,
* ``00007.doc``: the documents' 64-bit ids.

The table ``manifest`` lists the parts with the number of tokens before each
one, a prefix sum over the parts, which turns offsets in a part into offsets
in the whole corpus.  The folder must be mounted on every executor.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..session import local_path
from .storage import small_batches
from .words import batch_encoder

DOCS_PER_READ = 2_000
#: Tokens returned at once.
TOKENS_PER_BATCH = 8_000_000
#: Stands for a missing doc_id in the files.
NO_ID = -2**63


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


@lru_cache(1)
def text_encoder(tokenizer_file: str) -> tuple[Callable[[Iterable[str]], Iterator[bytes]], str]:
    """A function from texts to the ids of each, packed as integers of the returned type code.

    Strings of special tokens are ordinary text.  The function and the words
    it remembers serve all tasks of a worker process.
    """
    from tokenizers import Tokenizer

    tokenizer, letters = Tokenizer.from_file(tokenizer_file), byte_letters()
    kind, model = "H" if tokenizer.get_vocab_size() <= 65536 else "I", tokenizer.model
    spelled = lambda piece: piece.encode("utf-8", "replace").decode("latin-1").translate(letters)
    return batch_encoder(lambda piece: array(kind, [t.id for t in model.tokenize(spelled(piece))]).tobytes()), kind


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their token files to ``folder``.

    A null text counts as empty; every document ends with ``end_id``.  A part
    takes its final name only when complete, and a task that runs again
    writes the same part, so lost executors leave no damage.
    """
    path = local_path(folder)
    small_batches()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        task = TaskContext.get()
        part, own = task.partitionId(), f".{task.taskAttemptId()}"
        name, ends, ids, tokens = f"{path}/{part:05d}", [0], [], 0

        def texts() -> Iterator[str]:
            for batch in chain([first], batches):
                ids.extend(NO_ID if i is None else i for i in batch.column("doc_id").to_pylist())
                yield from (t.as_py() or "" for t in batch.column("text"))

        os.makedirs(path, exist_ok=True)
        encoder, kind = text_encoder(tokenizer_file)
        end, out = array(kind, [end_id]).tobytes(), open(f"{name}.bin{own}", "wb")
        for code in encoder(texts()):
            tokens += len(code) // len(end) + 1
            ends.append(tokens)
            out.write(code + end)
        out.close()
        np.array(ends, "<i8").tofile(f"{name}.idx{own}")
        np.array(ids, "<i8").tofile(f"{name}.doc{own}")
        for kind in ("bin", "idx", "doc"):
            os.replace(f"{name}.{kind}{own}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [len(ids)], "tokens": [tokens], "width": [len(end)]})

    parts = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "part long, docs long, tokens long, width long"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of ``doc_id, start, n_tokens, ids`` from the memory-mapped files in ``folder``.

    ``start`` counts the tokens of all documents before; ``ids`` holds the
    document's tokens as little-endian unsigned 32-bit integers.
    """
    path = local_path(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                name = f"{path}/{r['part']:05d}"
                ids = np.memmap(f"{name}.bin", f"<u{r['width']}", "r")
                to = min(r["first"] + DOCS_PER_READ, r["docs"])
                ends = np.memmap(f"{name}.idx", "<i8", "r")[r["first"]:to + 1]
                docs = np.memmap(f"{name}.doc", "<i8", "r")[r["first"]:to]
                full = np.flatnonzero(np.diff((ends[1:] - ends[0]) // TOKENS_PER_BATCH)) + 1
                for doc, end in zip(np.split(docs, full), np.split(ends[1:], full), strict=True):
                    begin = np.append(ends[np.searchsorted(ends, end[0]) - 1], end[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc, mask=doc == NO_ID), pa.array(begin + r["base"]), pa.array(end - begin),
                         pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(begin, end, strict=True)], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    parts = spark.read.schema("part long, docs long, tokens long, width long, base long").parquet(f"{folder}/manifest")
    reads = parts.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("docs") - 1, F.lit(DOCS_PER_READ).cast("long"))))
    return (reads.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part", "first")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))
