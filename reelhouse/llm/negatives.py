"""Mines hard negatives: rows of another label that score almost as high as a true match.

Scores are inner products of whole-number vectors. Every anchor row is compared with all
rows, but reads only the blocks that can matter:

- Rows are ordered along a Hilbert curve through the vector space and stored as Parquet, one
  row per block of ``BLOCK_ROWS`` neighbours, next to the least and greatest value of each
  dimension in the block (its zone map).
- Interval arithmetic on a zone map bounds the scores that an anchor can reach in a block. The
  block is read only if these bounds meet a window of scores that the anchor looks for.
- A first pass reads, for each anchor, one promising block out of every ``ZONES`` blocks. The
  scores found there narrow the windows for the second pass, which is exact.

Clustered vectors skip most blocks. In vectors without any structure every block can hold a
high score in some direction, so nearly all are read.

Blocks and anchors travel in packed arrays. No step depends on how rows spread over labels:
a label with a third of all rows fills more blocks, not larger ones.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import fresh_location

BLOCK_ROWS = 1024
ZONES = 512          # zone maps, and targets, that are compared as one pair of arrays
SHARES = 16          # copies of the zone maps, so that comparing them is spread over tasks
CURVE_BITS = 2       # the curve tells 4 ranges of each dimension apart
HIT = "anchor bigint, place bigint, score bigint, vec_id bigint"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells`` (whole numbers below 2^bits),
    as rows of bytes that sort like the position. By Skilling's transposed form (2004)."""
    x = cells.T.astype(np.int64)
    steps = [1 << level for level in reversed(range(1, bits))]
    for step in steps:
        for axis in x:
            high = (axis & step) != 0
            swap = np.where(high, 0, (x[0] ^ axis) & (step - 1))
            x[0] ^= np.where(high, step - 1, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)     # Gray code
    flip = np.zeros_like(x[-1])
    for step in steps:
        flip ^= np.where(x[-1] & step, step - 1, 0)
    planes = [((x ^ flip) >> level) & 1 for level in reversed(range(bits))]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in the npy format, in the smallest type that holds them."""
    if values.size:
        values = values.astype(np.promote_types(np.min_scalar_type(values.min()), np.min_scalar_type(values.max())))
    out = io.BytesIO()
    np.save(out, values)
    return out.getvalue()


def unpacked(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data)).astype(np.int64)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix; short ones are filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the ``vector`` of whole numbers floor(scale x component).

    Rows without id, label or vector, or with a component that is NULL or not finite, are left
    out. Of rows with the same id one stays.
    """
    good = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good)
            .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("row"))
            .select("vec_id", "row.label", F.transform(
                "row.embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


class BlockStore:
    """Rows in Hilbert order, stored in blocks with zone maps below ``path``."""

    def __init__(self, rows: DataFrame, path: str):
        """``rows`` come from ``whole_vectors``."""
        spark = rows.sparkSession
        def mean_of(term) -> Column:
            return F.avg(F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + term(x.cast("double"))) / F.greatest(F.size("vector"), F.lit(1)))

        total = rows.agg(F.max(F.size("vector")).alias("width"), mean_of(lambda x: x).alias("m1"),
                         mean_of(lambda x: x * x).alias("m2")).first()
        self.width = max(total.width or 0, 1)
        mean = total.m1 or 0.0
        spread = max((total.m2 or 0.0) - mean * mean, 0.0) ** 0.5
        # Quartiles of a normal distribution: about as many components in each range.
        cuts, width = [mean - 0.67 * spread, mean, mean + 0.67 * spread], self.width

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = hilbert_keys(np.digitize(matrix(batch.column("vector"), width), cuts), CURVE_BITS)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())],
                                                 names=[*batch.schema.names, "place"])

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    part = batch.slice(start, BLOCK_ROWS)
                    ids = part.column("vec_id").to_numpy()
                    order = np.argsort(ids)       # ties then go to the smaller id
                    vectors = matrix(part.column("vector"), width)[order]
                    labels = part.column("label").to_numpy()[order]
                    yield pa.RecordBatch.from_pydict({
                        name: pa.array([packed(x)], pa.binary()) for name, x in (
                            ("ids", ids[order]), ("labels", labels), ("vectors", vectors), ("least", vectors.min(axis=0)),
                            ("greatest", vectors.max(axis=0)), ("present", np.unique(labels)))})

        (rows.mapInArrow(place, "vec_id bigint, label bigint, vector array<bigint>, place binary")
         .repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
         .mapInArrow(cut, "ids binary, labels binary, vectors binary, least binary, greatest binary, present binary")
         .withColumn("block", F.monotonically_increasing_id()).write.parquet(path))
        self.blocks = spark.read.parquet(path)
        self.count = self.blocks.count()

    def zones(self) -> DataFrame:
        """The zone maps alone, about ``ZONES`` in each row."""
        groups = max(1, -(-self.count // ZONES))
        return (self.blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int").alias("zone"))
                .agg(F.collect_list(F.struct("block", "least", "greatest", "present")).alias("maps")))

    def search(self, targets: DataFrame, same_label: bool, count: int) -> DataFrame:
        """The ``count`` highest scores of each target within its window: ``anchor``, ``place``,
        ``score``, ``vec_id`` and ``rank``. Ties go to the smaller ``vec_id``.

        Targets are ``anchor`` and ``place`` (together unique), ``label``, ``vector``, and the
        window ``low`` to ``high``. With ``same_label`` only rows of the target's label count
        (the anchor itself does not), else only rows of other labels. Scores are exact below 2^53.
        """
        first = self._pass(targets, same_label, count, probe=True)
        floor = (first.where(F.col("rank") == count)
                 .select("anchor", "place", F.col("score").alias("reached")))
        narrowed = (targets.join(floor, ["anchor", "place"], "left")
                    .withColumn("low", F.greatest("low", "reached")).drop("reached"))
        return self._pass(narrowed, same_label, count, probe=False)

    def _pass(self, targets: DataFrame, same_label: bool, count: int, probe: bool) -> DataFrame:
        """Search all blocks that can hold a result, or with ``probe`` only the most promising
        one of every group of zone maps."""
        width, names = self.width, ["anchor", "place", "label", "low", "high"]
        groups = max(1, -(-self.count // ZONES))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, ZONES):
                    part = batch.slice(start, ZONES)
                    about = np.stack([part.column(n).to_numpy() for n in names])
                    yield pa.RecordBatch.from_pydict({
                        "about": pa.array([packed(about)], pa.binary()),
                        "looking": pa.array([packed(matrix(part.column("vector"), width))], pa.binary())})

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    about, looking = unpacked(row["about"]), unpacked(row["looking"])
                    wanted = blocks_to_read(about, looking, row["maps"], same_label, probe)
                    for zone, readers in zip(row["maps"], wanted.T):
                        if readers.any():
                            yield pa.RecordBatch.from_pydict({
                                "block": pa.array([zone["block"]], pa.int64()),
                                "about": pa.array([packed(about[:, readers])], pa.binary()),
                                "looking": pa.array([packed(looking[readers])], pa.binary())})

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = pd.DataFrame({n: np.zeros(0, np.int64) for n in ("anchor", "place", "score", "vec_id")})
            waiting = []
            for batch in batches:
                for row in batch.to_pylist():
                    waiting.append(best_in_block(*[unpacked(row[n]) for n in ("about", "looking", "ids", "labels", "vectors")],
                                                 same_label, count))
                    if sum(map(len, waiting)) > len(best) + 100_000:
                        best, waiting = keep_best(pd.concat([best, *waiting]), count), []
            yield pa.RecordBatch.from_pandas(keep_best(pd.concat([best, *waiting]), count), preserve_index=False)

        parts = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        routes = (targets.select(*names, "vector").mapInArrow(pack, "about binary, looking binary")
                  .withColumns({"zone": F.explode(F.sequence(F.lit(0), F.lit(groups - 1))),
                                "share": F.pmod(F.xxhash64("about"), F.lit(SHARES)).cast("int")})
                  .join(self.zones().withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))),
                        ["zone", "share"]).select("about", "looking", "maps")
                  .mapInArrow(choose, "block bigint, about binary, looking binary"))
        hits = (routes.repartition(parts, "block")
                .join(self.blocks.select("block", "ids", "labels", "vectors").repartition(parts, "block"), "block")
                .mapInArrow(read, HIT))
        order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "vec_id")
        return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def blocks_to_read(about: np.ndarray, looking: np.ndarray, maps: list[dict], same_label: bool,
                   probe: bool) -> np.ndarray:
    """For each target (row) and block (column), whether the block can hold a result."""
    _, _, label, low, high = about
    least, greatest = (np.stack([unpacked(m[n]) for m in maps]).astype(float) for n in ("least", "greatest"))
    up, down = np.maximum(looking, 0).astype(float), np.minimum(looking, 0).astype(float)
    most, fewest = up @ greatest.T + down @ least.T, up @ least.T + down @ greatest.T
    wanted = (most >= low[:, None]) & (fewest <= high[:, None]) & (low <= high)[:, None]
    for k, zone in enumerate(maps):
        present = unpacked(zone["present"])
        wanted[:, k] &= np.isin(label, present) if same_label else (len(present) > 1) | (label != present[0])
    if probe:
        most[~wanted] = -np.inf
        wanted &= np.arange(len(maps)) == most.argmax(axis=1)[:, None]
    return wanted


def best_in_block(about: np.ndarray, looking: np.ndarray, ids: np.ndarray, labels: np.ndarray,
                  vectors: np.ndarray, same_label: bool, count: int) -> pd.DataFrame:
    """Up to ``count`` results of each target among the rows of one block."""
    anchor, place, label, low, high = about
    scores = looking.astype(float) @ vectors.astype(float).T
    fits = (label[:, None] == labels) == same_label
    fits &= (scores >= low[:, None]) & (scores <= high[:, None]) & (anchor[:, None] != ids)
    scores[~fits] = -np.inf
    found, rows = [], np.arange(len(anchor))
    for _ in range(min(count, len(ids))):
        top = scores[rows].argmax(axis=1)         # of equal scores the first, with the smallest id
        value = scores[rows, top]
        rows, top, value = (x[value > -np.inf] for x in (rows, top, value))
        found.append(pd.DataFrame({"anchor": anchor[rows], "place": place[rows], "score": value.astype(np.int64),
                                   "vec_id": ids[top]}))
        scores[rows, top] = -np.inf
    return pd.concat(found)


def keep_best(hits: pd.DataFrame, count: int) -> pd.DataFrame:
    hits = hits.sort_values(["anchor", "place", "score", "vec_id"], ascending=[True, True, False, True])
    return hits[hits.groupby(["anchor", "place"]).cumcount() < count]


def mine_hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``embeddings`` has ``vec_id``, ``label`` (a whole number) and ``embedding``. The positives of
    an anchor are the ``positives`` other rows of its label with the highest scores. Its negatives for a
    positive are the ``negatives`` best rows of other labels whose score lies within ``window``
    percent of the positive's. Result: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows that ``whole_vectors`` leaves out take no part. Vectors of unequal length count as
    filled up with zeros. Anchors without positives, and positives without negatives, have no rows.
    """
    spark = embeddings.sparkSession
    path = fresh_location(spark, "negatives")
    whole_vectors(embeddings, scale).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    store = BlockStore(rows, f"{path}/blocks")
    anchors = rows.where(is_anchor).select(F.col("vec_id").alias("anchor"), "label", "vector")
    anything = {"place": F.lit(0).cast("long"), "low": F.lit(-(1 << 62)), "high": F.lit(1 << 62)}
    store.search(anchors.withColumns(anything), True, positives).write.parquet(f"{path}/positives")
    found = spark.read.parquet(f"{path}/positives").select(
        "anchor", F.col("rank").cast("long").alias("place"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"))

    def hundredth(x: Column) -> Column:
        """x / 100, rounded down."""
        return F.floor(x.cast("decimal(20,0)") / 100).cast("long")

    targets = anchors.join(found, "anchor").select(
        "anchor", "place", "label", "vector", (-hundredth(F.col("positive_score") * -window[0])).alias("low"),
        hundredth(F.col("positive_score") * window[1]).alias("high"))
    return (store.search(targets, False, negatives).join(found, ["anchor", "place"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
                    F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
