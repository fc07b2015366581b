"""Mix sources to target weights by entropy balancing.

Among all document rates that give each source its target of words, entropy
balancing takes those closest to 1 (in relative entropy, document by document).
They have the form exp(multiplier * size), up to the most copies allowed, with a
multiplier for each value of each margin, a margin being a column with targets
such as the source. Newton steps on the convex dual find the multipliers.
Documents of one size with the same margin values share a rate, so the steps run on
one row per combination. The rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.tables import stored

# Documents of one source and size are rounded in this many runs at once.
RUNS = 64
CORRECTIONS = 3
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: str = "text") -> Column:
    """Words of a text, which ASCII white space separates; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, weights: list[float], total: float, most: float) -> DataFrame:
    """Targets for ``sources`` (source, source_size), as a column ``target``.

    The weights go round the sources in order of their names, null last, and
    share ``total`` times all sizes. No target exceeds ``most`` times its
    source's size; what exceeds it is shared by weight among the others.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    sized = sources.withColumn("weight", weight).withColumn("bound", F.col("source_size") * F.lit(float(most)))
    # The sources that reach their bound first are full; the first that does not sets the share per weight.
    order = Window.orderBy(F.col("bound") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.lit(float(total)) * F.sum("source_size").over(everything) - (F.sum("bound").over(order) - F.col("bound"))
    weights_left = F.sum("weight").over(everything) - (F.sum("weight").over(order) - F.col("weight"))
    shared = sized.withColumn("share", left / weights_left)
    open_share = F.min(F.when(F.col("share") * F.col("weight") < F.col("bound"), F.struct(F.col("bound") / F.col("weight"), "share"))).over(everything)
    return shared.withColumn("target", F.least("bound", F.coalesce(open_share["share"] * F.col("weight"), "bound"))).select(
        "source", "source_size", "target"
    )


def entropy_balance(
    cells: DataFrame, targets: dict[str, str], size: str | None = None, most: float = float("inf"), tolerance: float = 1e-6, rounds: int = 12
) -> DataFrame:
    """Add the ``rate``, at most ``most``, that gives every margin its target.

    ``cells`` has ``words`` per combination of margin values and of the ``size`` of
    the documents behind them; without ``size``, words are rated one by one.
    ``targets`` names, for each margin column, the column with the target of its
    value. A value with target 0 gets rate 0. Targets of different margins must
    have the same total.
    """
    tilt = F.lit(1.0) if size is None else F.col(size).cast("double")
    rate = F.least(F.exp(F.least("log_rate", F.lit(100.0))), F.lit(float(most)))
    fitted = cells.withColumn("log_rate", F.lit(0.0)).withColumn("error", F.lit(None).cast("double"))
    for _ in range(rounds):
        for _ in range(4):
            worst = F.lit(0.0)
            for margin, target in targets.items():
                same = Window.partitionBy(margin)
                fitted = fitted.withColumn("now", F.sum(F.col("words") * rate).over(same)).withColumn(
                    "slope", F.sum(F.when(rate < most, F.col("words") * tilt * rate).otherwise(0.0)).over(same)
                )
                # A Newton step on the logarithm of the sum, which is nearly straight; none where all have the most copies.
                moving = (F.col("slope") > 0) & (F.col(target) > 0)
                step = F.when(moving, F.ln(F.col(target) / F.col("now")) * F.col("now") / F.col("slope")).otherwise(0.0)
                gap = F.when(moving, F.abs(F.col(target) / F.col("now") - 1)).otherwise(0.0)
                fitted = fitted.withColumn("error", F.greatest(worst, gap)).withColumn("log_rate", F.col("log_rate") + step * tilt)
                worst = F.col("error")
        fitted = stored(fitted, "mixing-rates")
        error = fitted.agg(F.max("error")).first()[0]
        if error is None or error <= tolerance:
            break
    empty = " OR ".join(f"`{t}` = 0" for t in targets.values())
    return fitted.withColumn("rate", F.when(F.expr(empty), 0.0).otherwise(rate)).drop("log_rate", "error", "now", "slope")


def round_to_copies(rated: DataFrame) -> DataFrame:
    """Turn the ``rate`` of (doc_id, source, size) rows into whole ``copies``, each the rate rounded down or up.

    The fractions are added up over a source's documents in order of size, and
    a document gets one copy more where the sum passes a whole number. Neighbours
    are of like size, so a source's words miss their target by less than its
    largest document. What is missed is then made up by rounding single documents
    of fitting size the other way.
    """
    run = F.pmod(F.xxhash64("doc_id"), F.lit(RUNS))
    rated = rated.withColumn("run", run).withColumn("part", F.col("rate") - F.floor("rate"))
    runs = rated.groupBy("source", "size", "run").agg(F.count("*").alias("documents"), F.first("part").alias("step"))
    earlier = F.sum(F.col("documents") * F.col("step")).over(Window.partitionBy("source").orderBy("size", "run"))
    runs = runs.select("source", "size", "run", (earlier - F.col("documents") * F.col("step")).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("source", "size", "run").orderBy("doc_id"))
    numbered = rated.withColumn("place", place).alias("d").join(
        runs.alias("r"), F.expr("d.source <=> r.source AND d.size = r.size AND d.run = r.run")
    )
    passed = [F.floor(F.col("r.earlier") + F.col("d.part") * (F.col("d.place") - k) + F.lit(0.5)) for k in (0, 1)]
    rounded = numbered.select("d.*", (F.floor("d.rate") + passed[0] - passed[1]).alias("copies")).drop("run", "place")
    for _ in range(CORRECTIONS):
        rounded = _correct(stored(rounded, "copies"))
    return rounded.drop("part")


def _correct(rounded: DataFrame) -> DataFrame:
    """Round one document per source the other way if that brings the source nearer to its target."""
    gaps = rounded.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    change = F.when(F.col("copies") > F.col("rate"), -1).otherwise(1)
    left = F.abs(F.col("gap") - change * F.col("size"))
    best = (
        rounded.alias("d")
        .join(gaps.withColumnRenamed("source", "of"), F.expr("source <=> of"))
        .where((F.col("part") > 0) & (left < F.abs("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(left.alias("left"), "doc_id", change.alias("change"))).alias("best"))
        .select(F.col("best.doc_id").alias("changed"), "best.change")
    )
    found = rounded.join(best, F.expr("doc_id <=> changed"), "left")
    return found.withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("changed", "change")


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies``.

    ``documents`` has ``doc_id``, ``text`` and ``source``; a null source is a
    source of its own. ``size`` counts words. No document is taken more than
    ``most`` times. Rows that repeat a ``doc_id`` are one document, and so are all
    rows without one.
    """
    sized = documents.select("doc_id", F.struct("source", count_words().alias("size")).alias("d"))
    sized = stored(sized.groupBy("doc_id").agg(F.min("d").alias("d")).select("doc_id", "d.source", "d.size"), "sizes")
    cells = stored(sized.groupBy("source", "size").agg((F.count("*") * F.col("size")).alias("words")), "sizes-by-source")
    targets = share_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), list(weights), total, most)
    cells = cells.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source")).select("c.*", "t.source_size", "t.target")
    full = F.col("target") >= F.col("source_size") * F.lit(float(most) * (1 - 1e-9))  # every document has to be taken most often
    open_cells = entropy_balance(cells.where(~full), {"source": "target"}, "size", most)
    rates = open_cells.unionByName(cells.where(full).withColumn("rate", F.lit(float(most)))).drop("words")
    rated = sized.alias("d").join(rates.alias("r"), F.expr("d.source <=> r.source AND d.size = r.size"))
    rated = rated.select("d.*", "r.source_size", "r.target", "r.rate")
    return round_to_copies(rated)


def mixed(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as many times as it is taken, with all its columns."""
    taken = mix_sources(documents, **settings).where("copies > 0").select(F.col("doc_id").alias("taken_id"), F.col("copies").cast("int"))
    found = documents.select("doc_id", F.struct("*").alias("document")).join(taken, F.expr("doc_id <=> taken_id"))
    return found.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
