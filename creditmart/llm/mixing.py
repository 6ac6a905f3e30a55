"""Mixing sources to target weights along a training curriculum.

Every source has a target number of words and a weight schedule over training
time. The integral of the schedule is the source's cumulative demand. Documents
are laid end to end as the source's supply, repeated for as many epochs as the
target asks; a document is trained on at the time when the demand reaches it.
Sorting all documents by that time gives the order of training.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmart.llm.tables import written
from creditmart.llm.words import WORD_PATTERN

#: Weights that sources take in turn, ordered by name.
WEIGHTS = (5.0, 2.0, 1.0)
#: Relative weight at evenly spaced times from start to end of training, one schedule per weight:
#: large sources fade, small ones grow.
SCHEDULES = ((1.2, 1.0, 0.8), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
#: No source or document is used more often than this.
MAX_EPOCHS = 3
#: Rows whose running totals are computed together, on average.
BUCKET_ROWS = 20_000


def training_time(demand: Column, schedule: Sequence[float]) -> Column:
    """Time (0 to 1) at which a source has met ``demand``, a share (0 to 1) of its target.

    The schedule is piecewise linear, so its integral is quadratic in each piece
    and is inverted there in closed form.
    """
    pieces = len(schedule) - 1
    areas = [(a + b) / 2 / pieces for a, b in zip(schedule, schedule[1:])]
    total, done, time = sum(areas), 0.0, F.lit(1.0)
    steps = []
    for i, (a, b, area) in enumerate(zip(schedule, schedule[1:], areas)):
        rest = demand * total - F.lit(done)
        slope = (b - a) * pieces
        # the root form that also holds for a flat piece
        inside = 2 * rest / (a + F.sqrt(F.greatest(F.lit(a * a) + 2 * slope * rest, F.lit(0.0))))
        done += area
        steps.append((demand * total <= done, F.lit(i / pieces) + inside))
    for within, value in reversed(steps):
        time = F.when(within, value).otherwise(time)
    return F.least(F.greatest(time, F.lit(0.0)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Targets per source from (source, source_size): all words, shared by weight.

    Sources take the weights in turn by code point order, null last. A target
    stops at ``MAX_EPOCHS`` times the source's size and the excess goes to the others by
    weight. With a common price p, a source gets min(weight * p, its limit). The
    price at which the targets add up to the total is the largest of the prices
    that follow from taking the first k sources, by limit per weight, as full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rank = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    limits = (sizes.withColumn("turn", (rank % len(weights)).cast("int")).withColumn("weight", weight)
              .withColumn("limit", F.lit(float(MAX_EPOCHS)) * F.col("source_size")))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everywhere = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    price = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (limits.withColumn("price", price).withColumn("price", F.max("price").over(everywhere))
            .select("source", "source_size", "turn",
                    F.least(F.col("weight") * F.col("price"), F.col("limit")).alias("target")))


def plan_mix(documents: DataFrame, weights: Sequence[float] = WEIGHTS,
             schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """How often and when each document is trained on.

    Returns one row per row of ``documents``: doc_id, fingerprint (of the text),
    source, size (words; none for a null text), source_size, target (words the
    source should give) and times (when each of its copies is due, 0 to 1; empty
    if it is left out). Documents without words are taken once. Whole documents
    are taken, so a source misses its target by at most half a document. To keep
    that small, a source's largest documents (over 1/200 of it) are chosen first
    and the others make up for their rounding. The choice depends on the rows
    alone, not on their partitions. Other columns are ignored.
    """
    rows = written(documents.select(
        "doc_id", "source", F.xxhash64("doc_id", "text").alias("fingerprint"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")), "mix")
    targets = written(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "targets")
    bits = max(0, math.ceil(math.log2(max(1, rows.count()) / BUCKET_ROWS)))
    hashed = F.xxhash64("fingerprint", F.lit(1))
    bucket = F.shiftrightunsigned(hashed, 64 - bits) if bits else F.lit(0).cast("long")
    known = (rows.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("large", F.col("size") * 200 > F.col("source_size"))
             .withColumn("bucket", bucket).withColumn("place", F.shiftrightunsigned(hashed, 1)))

    sums = known.groupBy("source", "large", "bucket").agg(F.sum("size").alias("words"))
    part = Window.partitionBy("source", "large")
    sums = sums.select("source", "large", "bucket", F.sum("words").over(part).alias("part_size"), F.coalesce(
        F.sum("words").over(part.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("source", "large", "bucket")]
    run = (Window.partitionBy("source", "large", "bucket").orderBy("place", "doc_id", "size")
           .rowsBetween(Window.unboundedPreceding, -1))
    placed = (known.withColumn("inside", F.coalesce(F.sum("size").over(run), F.lit(0))).alias("k")
              .join(sums.alias("s"), same[0] & same[1] & same[2])
              .select("k.*", "part_size", (F.col("inside") + F.col("earlier") + F.col("size") / 2).alias("middle")))
    placed = written(placed, "mix-supply")

    def copies(wanted: Column) -> Column:
        """Epochs whose supply of this document is due before ``wanted`` words are reached."""
        due = F.ceil(F.try_divide(wanted - F.col("middle"), F.col("part_size")))
        return F.when(F.col("size") == 0, F.lit(1)).otherwise(
            F.greatest(F.lit(0), F.least(F.lit(MAX_EPOCHS), due))).cast("int")

    share = F.coalesce(F.try_divide(F.col("target") * F.col("part_size"), F.col("source_size")), F.lit(0.0))
    large = (placed.where("large").withColumn("wanted", share).withColumn("copies", copies(share)))
    taken = large.groupBy(F.col("source").alias("of")).agg(F.sum(F.col("copies") * F.col("size")).alias("large_taken"))
    rest = F.greatest(F.col("target") - F.coalesce(F.col("large_taken"), F.lit(0)), F.lit(0.0))
    small = (placed.where(~F.col("large")).join(taken, F.col("source").eqNullSafe(F.col("of")), "left")
             .withColumn("wanted", rest).withColumn("copies", copies(rest)).drop("of", "large_taken"))

    demand = lambda epoch: F.least(F.lit(1.0), F.when(F.col("size") == 0, F.lit(0.5)).otherwise(
        F.try_divide(F.col("middle") + epoch * F.col("part_size"), F.col("wanted"))))

    def time(epoch: Column) -> Column:
        by_turn = training_time(demand(epoch), schedules[0])
        for i, schedule in enumerate(schedules[1:], 1):
            by_turn = F.when(F.col("turn") == i, training_time(demand(epoch), schedule)).otherwise(by_turn)
        return by_turn

    epochs = F.filter(F.array(*[F.lit(i) for i in range(MAX_EPOCHS)]), lambda i: i < F.col("copies"))
    return large.unionByName(small).select(
        "doc_id", "fingerprint", "source", "size", "source_size", "target", F.transform(epochs, time).alias("times"))


def mix_documents(documents: DataFrame, **parameters) -> DataFrame:
    """The mixed corpus: rows of ``documents``, each as often as the mix takes it, in training order.

    Rows equal in doc_id and text have a plan each; the first of them follows the first plan, and so on.
    """
    key = lambda print_: F.struct(F.col("doc_id"), print_.alias("text"))
    plan = plan_mix(documents, **parameters).groupBy(key(F.col("fingerprint")).alias("planned row")).agg(
        F.array_sort(F.collect_list("times")).alias("planned times"))
    same_row = Window.partitionBy("this row").orderBy(F.lit(1))
    numbered = (documents.select(F.struct("*").alias("document"), key(F.xxhash64("doc_id", "text")).alias("this row"))
                .withColumn("copy", F.row_number().over(same_row)))
    return (numbered.join(plan, F.col("this row") == F.col("planned row"))
            .select("document", F.explode(F.get("planned times", F.col("copy") - 1)).alias("training time"))
            .orderBy("training time", "document.doc_id").select("document.*"))
