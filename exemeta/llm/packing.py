"""Pack token streams of many sources into fixed-size sequences at a steady mixture.

Every source is a queue of its documents' tokens. In each round a queue earns credit in proportion
to its weight, pays one credit per token and carries what it could not spend to the next round and
the next sequence. After time ``t`` a queue of weight ``w`` has therefore sent ``w * t`` tokens,
rounded, or all it has. That closed form lets any task compute any sequence's cuts on its own, so
credit carries over between partitions without a sequential pass.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exemeta.llm.common import documents, ship, stored
from exemeta.llm.tokens import encoder, in_parts

LENGTH = 2048


def _encoded(batches, path: str | None):
    """Rows (block, queue, start, doc_id, n, ids); ``start`` counts the queue's tokens in this task."""
    enc, sent, block = encoder(path), {}, TaskContext.get().partitionId()
    for batch in in_parts(batches):
        ids, starts = [enc.encode(t.as_py()) for t in batch.column(2)], []
        for queue, tokens in zip(batch.column(1).to_pylist(), ids, strict=True):
            starts.append(sent.get(queue, 0))
            sent[queue] = starts[-1] + len(tokens)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * len(batch), pa.int64()), batch.column(1), pa.array(starts, pa.int64()),
             batch.column(0), pa.array([len(t) for t in ids], pa.int64()),
             pa.array([t.astype(enc.dtype).tobytes() for t in ids], pa.binary()),
             pa.array([enc.dtype.itemsize] * len(batch), pa.int32())],
            ["block", "queue", "start", "doc_id", "n", "ids", "width"])


class Mixture:
    """How many tokens of each queue precede each sequence."""

    def __init__(self, totals: np.ndarray, weights: np.ndarray, length: int = LENGTH):
        self.totals, self.length = totals.astype(np.int64), length
        self.weights = weights / weights.max()
        self.end = float((totals / self.weights).max()) + 1 / self.weights.min()

    def _sent(self, time: np.ndarray) -> np.ndarray:
        """Tokens each queue has sent by each time."""
        return np.minimum(np.floor(time[:, None] * self.weights + 0.5).astype(np.int64), self.totals)

    def before(self, sequences: np.ndarray) -> np.ndarray:
        """Tokens of each queue before each sequence; a row adds up to the sequence's first token.

        Halves the time span down to the moment at which that many tokens are out. Queues that
        send at that very moment do so in their order.
        """
        target = np.minimum(sequences * self.length, self.totals.sum())
        low, high = np.zeros(len(target)), np.full(len(target), self.end)
        for _ in range(100):
            middle = (low + high) / 2
            if not ((middle > low) & (middle < high)).any():
                break
            fits = self._sent(middle).sum(1) <= target
            low, high = np.where(fits, middle, low), np.where(fits, high, middle)
        sent, next_ = self._sent(low), self._sent(high)
        missing = (target - sent.sum(1))[:, None]
        earlier = np.cumsum(next_ - sent, 1) - (next_ - sent)
        return sent + np.clip(missing - earlier, 0, next_ - sent)

    def around(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The sequence of a queue's token, exact but for one."""
        out = np.empty(len(token), np.int64)
        for i in range(0, len(token), 8192):
            time = (token[i:i + 8192] + 0.5) / self.weights[queue[i:i + 8192]]
            out[i:i + 8192] = self._sent(time).sum(1) // self.length
        return out


def _pieces(batches, queues: dict[str, int], mixture: Mixture):
    """Cut each document where its queue's share of a sequence ends."""
    for batch in in_parts(batches):
        doc, name, first, n, ids, width = (batch.column(i) for i in range(6))
        queue = np.array([queues[q] for q in name.to_pylist()])
        first, n = first.to_numpy(), n.to_numpy()
        low = np.maximum(mixture.around(queue, first) - 1, 0)
        spans = mixture.around(queue, first + n - 1) + 2 - low
        row = np.repeat(np.arange(len(n)), spans)
        sequence = np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans) + low[row]
        every, at = np.unique(np.concatenate([sequence, sequence + 1]), return_inverse=True)
        cuts = np.concatenate([mixture.before(every[i:i + 8192]) for i in range(0, len(every), 8192)])
        here, after = at[:len(sequence)], at[len(sequence):]
        q = queue[row]
        a = np.maximum(cuts[here, q], first[row])
        b = np.minimum(cuts[after, q], (first + n)[row])
        # Queues lie one after the other in a sequence.
        ahead = (np.cumsum(cuts, 1) - cuts)
        offset = ahead[after, q] - ahead[here, q] + a - cuts[here, q]
        real = b > a
        row, a, b, sequence, offset = (x[real] for x in (row, a, b, sequence, offset))
        if (b - a).sum() != n.sum():
            raise ArithmeticError("the sequences don't cover every token once")
        start = a - first[row]
        tokens = [np.frombuffer(x.as_buffer(), f"<u{w}") for x, w in zip(ids, width.to_pylist(), strict=True)]
        cut = [tokens[r][s:s + k].astype("<u4").tobytes()
               for r, s, k in zip(row.tolist(), start.tolist(), (b - a).tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [doc.take(pa.array(row)), pa.array(start), pa.array(b - a), pa.array(cut, pa.binary()),
             pa.array(n[row]), pa.array(sequence), pa.array(offset)],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack(docs: DataFrame, weights: dict[str, float] | None = None, length: int = LENGTH,
         tokenizer: str | None = None, source_col: str = "source") -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    Columns: doc_id, start (the document's tokens before the piece), length, ids (little-endian
    32-bit), doc_tokens, sequence_id and offset. All sequences but the last are full. ``weights``
    are the target token shares by source; a source that runs dry leaves its share to the others,
    and a missing one gets the smallest weight given. Without weights every source keeps its share
    of all tokens, from the first sequence to the last. A null source is a source of its own, a
    null text holds only the end id, and repeated rows are packed as often as they occur.

    One row per source reaches the driver; ids are written once and never shuffled unless the
    table of queue positions is too large for Spark to broadcast.
    """
    spark = docs.sparkSession
    ship(spark)
    rows = docs.select("doc_id", F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("queue"), "text")
    encoded = stored(rows.mapInArrow(
        partial(_encoded, path=tokenizer),
        "block long, queue string, start long, doc_id long, n long, ids binary, width int"), "token-queues")
    blocks = encoded.groupBy("queue", "block").agg(F.sum("n").alias("sent"))
    order = Window.partitionBy("queue").orderBy("block")
    blocks = stored(blocks.select("queue", "block", "sent", (F.sum("sent").over(order) - F.col("sent")).alias("base")),
                    "queue-blocks")
    totals = blocks.groupBy("queue").agg(F.sum("sent").alias("n")).orderBy("queue").collect()
    schema = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    if not totals:
        return spark.createDataFrame([], schema)
    counts = np.array([r.n for r in totals], np.float64)
    least = min(weights.values()) if weights else 0
    shares = np.array([weights.get(r.queue, least) for r in totals]) if weights else counts
    if not (shares > 0).all():
        raise ValueError("every weight must be positive")
    mixture = Mixture(counts, shares, length)
    placed = encoded.join(blocks.select("queue", "block", "base"), ["queue", "block"]).select(
        "doc_id", "queue", (F.col("base") + F.col("start")).alias("first"), "n", "ids", "width")
    queues = {r.queue: i for i, r in enumerate(totals)}
    return placed.mapInArrow(partial(_pieces, queues=queues, mixture=mixture), schema)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in 2048-token sequences mixed by source, with a checksum of the ids."""
    return pack(documents(spark, folder)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
