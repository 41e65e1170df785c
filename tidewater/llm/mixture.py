"""Packing of token sequences with a steady mixture of sources.

Documents are dealt to packers by a hash.  Each packer keeps a queue per source and fills
one window after the other by deficit round-robin: a source earns its share of every
window, and what a window could not give it is carried to the next one.  What earlier
packers owe a source is known from the token counts and carried over too.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.storage import stored
from tidewater.llm.tokens import default_tokenizer, encoder, tokenized

PACKER_TOKENS = 4 << 20     # tokens that one task packs
LEAST_PIECE = 64            # a source waits until it has earned a piece of this length


def fill_windows(lengths: dict[str, list[int]], owed: dict[str, float], window: int,
                 mixture: dict[str, float] | None = None) -> list[tuple[str, int, int, int, int, int]]:
    """Pieces (source, item, start, length, window number, offset) that hold every token once.

    ``lengths`` gives the items of each source's queue, ``owed`` the tokens it is owed at
    the start.  A source's share is its part of all tokens, or its weight in ``mixture``;
    when a queue is empty, the others fill its place, so only the last window has room left.
    """
    queues = {s: deque(enumerate(own)) for s, own in lengths.items() if own}
    total = {s: sum(own) for s, own in lengths.items()}
    weight = {s: (mixture or total).get(s, 0) for s in queues}
    earned = {s: window * weight[s] / max(sum(weight.values()), 1e-9) for s in queues}
    deficit = {s: min(max(owed.get(s, 0.0), -earned[s]), earned[s]) for s in queues}    # a window's share at most
    surplus = sum(deficit.values()) / window
    deficit = {s: x - surplus * earned[s] for s, x in deficit.items()}
    begun = dict.fromkeys(queues, 0)
    pieces, number = [], 0

    def serve(source: str, amount: int, offset: int) -> int:
        """Move up to ``amount`` tokens of a source into the window; the number moved."""
        queue, moved = queues[source], 0
        while queue and moved < amount:
            item, length = queue[0]
            start = begun[source]
            taken = min(length - start, amount - moved)
            pieces.append((source, item, start, taken, number, offset + moved))
            moved += taken
            begun[source] = start + taken
            if begun[source] == length:
                queue.popleft()
                begun[source] = 0
        deficit[source] -= moved
        return moved

    while queues:
        sum_of_weights = sum(weight[s] for s in queues)
        for s in queues:
            deficit[s] += window * (weight[s] / sum_of_weights if sum_of_weights else 1 / len(queues))
        filled = 0
        for s in sorted(queues, key=deficit.get, reverse=True):
            if deficit[s] >= LEAST_PIECE and filled < window:
                filled += serve(s, min(int(deficit[s]), window - filled), filled)
        while filled < window and (left := [s for s in queues if queues[s]]):
            best = max(left, key=deficit.get)
            filled += serve(best, window - filled, filled)
        queues = {s: q for s, q in queues.items() if q}
        number += 1
    return pieces


def pack_mixture(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2,
                 mixture: dict[str, float] | None = None, apart: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens with a steady source mixture.

    Returns one row per piece: doc_id, source, start (tokens of its document before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.  Every
    token lies in one piece; the pieces of a sequence have no gap.  A null or empty text
    is its end id alone; documents without a source share a queue; repeated rows are
    packed as often as they occur.  Other columns are dropped.  Every packer aims at the
    sources' shares of all tokens, or at ``mixture`` (source to weight).

    Documents that differ in the column ``apart`` never share a sequence, and the sources'
    shares are those among documents alike in it.  The result has this column too.
    """
    def words(name: str | None) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("")) if name else F.lit("")

    texts = docs.select("doc_id", "text", words("source").alias("source"), words(apart).alias("part"))
    tokens = stored(tokenized(texts, tokenizer, end_id, ["source", "part"]), "tokens")
    parts = tokens.groupBy("part").agg((1 + F.expr(f"sum(n_tokens) div {PACKER_TOKENS}")).alias("packers"))
    others = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("first_packer", F.coalesce(F.sum("packers").over(others), F.lit(0)))
    tokens = (tokens.join(F.broadcast(parts), "part")
              .withColumn("packer", F.col("first_packer") + F.pmod(F.xxhash64("doc_id", "n_tokens"), "packers"))
              .select("doc_id", "source", "part", "n_tokens", "ids", "packer"))

    # What each source has got from earlier packers, against its share of all that they packed.
    dealt = tokens.groupBy("packer", "part", "source").agg(F.sum("n_tokens").alias("n"))
    shares = dealt.groupBy("part", "source").agg(F.sum("n").cast("double").alias("share"))
    if mixture:
        weights = F.create_map(*(F.lit(x) for pair in mixture.items() for x in (pair[0], float(pair[1]))))
        shares = shares.withColumn("share", F.coalesce(weights[F.col("source")], F.lit(0.0)))
    sum_of_shares = F.sum("share").over(Window.partitionBy("part"))
    shares = shares.withColumn("part_of_all", F.col("share") / F.when(sum_of_shares > 0, sum_of_shares).otherwise(1.0))
    earlier = Window.partitionBy("part").orderBy("packer").rowsBetween(Window.unboundedPreceding, -1)
    whole = dealt.groupBy("packer", "part").agg(F.sum("n").alias("n")).select("packer", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("packed"))
    got = F.coalesce(F.sum("n").over(earlier.partitionBy("part", "source").orderBy("packer")), F.lit(0))
    owed = (dealt.withColumn("got", got).join(shares, ["part", "source"]).join(whole, "packer")
            .select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "source", "part", F.lit(-1).cast("long").alias("n_tokens"),
                    F.lit(None).cast("binary").alias("ids"), "packer",
                    (F.col("part_of_all") * F.col("packed") - F.col("got")).alias("owed"), "share"))

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    schema += f", `{apart}` string" if apart else ""

    def pack(table: pa.Table) -> pa.Table:
        sizes, names = table["n_tokens"].to_numpy(), table["source"].to_pylist()
        owed = {names[i]: table["owed"][int(i)].as_py() for i in np.flatnonzero(sizes < 0)}
        shares = {names[i]: table["share"][int(i)].as_py() for i in np.flatnonzero(sizes < 0)}
        members: dict[str, list[int]] = {}
        for i in np.flatnonzero(sizes > 0).tolist():
            members.setdefault(names[i], []).append(i)
        pieces = fill_windows({s: sizes[own].tolist() for s, own in sorted(members.items())}, owed, window, shares)
        kind, ids = encoder(tokenizer).dtype, table["ids"]
        rows = np.array([members[s][item] for s, item, *_ in pieces], np.int64)
        start, length, number, offset = np.array([p[2:] for p in pieces], np.int64).reshape(-1, 4).T
        cut = [np.frombuffer(ids[r].as_buffer(), kind, n, a * kind.itemsize).astype("<u4").tobytes()
               for r, a, n in zip(rows.tolist(), start.tolist(), length.tolist())]
        packer = table["packer"][0].as_py()
        alike = {apart: table["part"].take(rows)} if apart else {}
        return pa.table({"doc_id": table["doc_id"].take(rows), "source": table["source"].take(rows), "start": start, "length": length,
                         "ids": pa.array(cut, pa.binary()), "doc_tokens": sizes[rows], "sequence_id": number + (packer << 32), "offset": offset, **alike})

    return tokens.withColumns({"owed": F.lit(0.0), "share": F.lit(0.0)}).unionByName(owed).groupBy("packer").applyInArrow(pack, schema)


def packed_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents in sequences of 4096 tokens; the ids of each piece as a CRC-32."""
    packed = pack_mixture(spark.read.parquet(f"{root}/documents.parquet"), default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
