"""Sampling documents so that sources, languages and topics take given shares of the tokens."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barsignal.session import stored

#: Combinations of values that are fitted in memory; more of them are fitted by Spark.
CELLS_IN_MEMORY = 50_000


def affordable(shares: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Scale ``shares`` to a sum of 1, or of ``most`` if that is less, with no value above its part of ``most``."""
    held = np.zeros(len(shares), bool)
    while True:
        free = shares[~held].sum()
        scale = max(0.0, 1 - most[held].sum()) / free if free > 0 else 0.0
        over = ~held & (shares * scale > most)
        if not over.any():
            return np.where(held, most, shares * scale)
        held |= over


def rake(cells: np.ndarray, tokens: np.ndarray, targets: list[np.ndarray], most: np.ndarray | float = np.inf,
         rounds: int = 200, close: float = 1e-9) -> np.ndarray:
    """Iterative proportional fitting: scale ``tokens`` until each margin has its target shares.

    ``cells`` holds one row per combination with its value's index in every margin. No combination
    gets more than its entry of ``most``: those that reach it are held there and the others of the
    same value make up for them. Combinations without tokens stay empty, so targets that need them
    are met as nearly as the data allow, the last margin's first.
    """
    most = np.broadcast_to(most, len(tokens))
    fitted = np.minimum(tokens / max(tokens.sum(), 1e-300), most)
    for _ in range(rounds):
        worst = 0.0
        for margin, target in enumerate(targets):
            at = cells[:, margin]
            full = fitted >= most * (1 - 1e-12)
            held, free = np.bincount(at, fitted * full, len(target)), np.bincount(at, fitted * ~full, len(target))
            down = np.divide(target, held + free, out=np.ones(len(target)), where=held + free > 0)
            up = np.divide(target - held, free, out=np.ones(len(target)), where=free > 0)
            factor = np.where(down < 1, down, up)
            fitted = np.minimum(fitted * np.where(full & (down[at] >= 1), 1.0, factor[at]), most)
            worst = max(worst, np.abs(factor - 1).max(initial=0))
        if worst < close:
            break
    return fitted


def with_sampling(docs: DataFrame, margins: dict[str, Column], tokens: Column, targets: dict[str, dict[str, float]] | None = None,
                  flatten: float = 0.9, seed: int = 17, keep: float | None = None) -> DataFrame:
    """Add ``sampling_probability`` and ``sampled`` to every row.

    ``margins`` names the columns to balance and ``tokens`` gives a row's weight. ``targets`` maps
    a margin's values to their wanted shares; for a margin without an entry, shares are the present
    ones to the power ``flatten``, which lifts small values. ``keep`` is the share of all tokens
    that the sample has on average. No document repeats: what is too rare for its part is taken
    whole, and the rest makes up for it. Without ``keep`` it is a half, or less if values named in
    ``targets`` have too few tokens to reach their shares of a half.

    A row is sampled if a hash of its id and text falls below its probability, so repeated rows are
    sampled alike and a rerun chooses the same. Null values are a value of their own, null or
    negative tokens count as 0, and an empty table stays empty.
    """
    names = list(margins)
    weight = F.greatest(F.coalesce(tokens.cast("double"), F.lit(0.0)), F.lit(0.0))
    rows = docs.select(F.struct(*docs.columns).alias("row"), weight.alias("tokens"),
                       *(F.coalesce(margins[n].cast("string"), F.lit("(none)")).alias(n) for n in names))
    combined = stored(rows.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mixture")
    order = sorted(names, key=lambda n: n in (targets or {}))  # given targets last, so that they are met first
    if combined.count() > CELLS_IN_MEMORY:
        table = _fitted_by_spark(combined, order, targets or {}, flatten, keep)
    else:
        cells = combined.orderBy(*names).collect()
        chances = _chances(cells, order, targets or {}, flatten, keep)
        table = F.broadcast(docs.sparkSession.createDataFrame(
            [(*(c[n] for n in names), float(p)) for c, p in zip(cells, chances)],
            ", ".join(f"`{n}` string" for n in names) + ", sampling_probability double",
        ))
    drawn = (F.xxhash64(F.lit(seed), "row.doc_id", "row.text") / F.lit(2.0**64)) + 0.5
    joined = rows.drop("tokens").join(table, names, "left")
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("sampling_probability", "sampled")]
    return joined.select(*others, "sampling_probability", (drawn < F.col("sampling_probability")).alias("sampled"))


def _chances(cells: list[Row], names: list[str], targets: dict[str, dict[str, float]], flatten: float, keep: float | None) -> np.ndarray:
    """The sampling probability of each combination of values."""
    present = np.array([c["tokens"] for c in cells], float)
    index, shares, sizes = np.zeros((len(cells), len(names)), int), [], []
    for margin, name in enumerate(names):
        values, index[:, margin] = np.unique(np.array([c[name] for c in cells], object), return_inverse=True)
        size = np.bincount(index[:, margin], present, len(values)) / max(present.sum(), 1e-300)
        share = size**flatten
        if name in targets:
            share = np.array([targets[name].get(v, 0.0) for v in values]) * (size > 0)
        shares.append(share / max(share.sum(), 1e-300))
        sizes.append(size)
    if keep is None:
        given = [(size[share > 0] / share[share > 0]).min(initial=1) for size, share, n in zip(sizes, shares, names) if n in targets]
        keep = min([0.5, *given])
    most = present / max(present.sum() * keep, 1e-300)
    fitted = rake(index, present, [affordable(share, size / max(keep, 1e-300)) for share, size in zip(shares, sizes)], most)
    chances = np.divide(fitted, most, out=np.zeros(len(most)), where=most > 0)
    return np.where(chances > 1 - 1e-9, 1.0, chances)


def _fitted_by_spark(combined: DataFrame, names: list[str], targets: dict[str, dict[str, float]], flatten: float,
                     keep: float | None, rounds: int = 200, close: float = 1e-4) -> DataFrame:
    """What ``_chances`` does, with one aggregation and join for each margin and round."""
    total = max(combined.agg(F.sum("tokens")).first()[0] or 0.0, 1e-300)
    margins = {}
    for name in names:
        sizes = combined.groupBy(name).agg((F.sum("tokens") / total).alias("size"))
        share = F.pow("size", F.lit(flatten))
        if name in targets:
            given = combined.sparkSession.createDataFrame([(v, float(x)) for v, x in targets[name].items()], f"`{name}` string, given double")
            sizes, share = sizes.join(given, name, "left"), F.when(F.col("size") > 0, F.coalesce("given", F.lit(0.0))).otherwise(0.0)
        margins[name] = stored(sizes.select(name, "size", share.alias("share")), "margin")
    if keep is None:
        keep = 0.5
        for name in (n for n in names if n in targets):
            limits = margins[name].agg(F.sum("share"), F.min(F.when(F.col("share") > 0, F.col("size") / F.col("share")))).first()
            keep = min(keep, (limits[0] or 0.0) * (limits[1] or 1.0) or keep)
    for name, values in margins.items():
        # As in affordable(): raise the scale until the values that are taken whole stay the same.
        most, scale, held = F.col("size") / keep, 0.0, -1
        while True:
            full = F.col("share") * scale > most
            now = values.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("share")))).first()
            if now[0] == held:
                break
            held, scale = now[0], max(0.0, 1 - (now[1] or 0.0)) / now[2] if now[2] else scale
        margins[name] = values.select(name, F.least(most, F.col("share") * scale).alias("target"))
    cells = combined.select(*names, (F.col("tokens") / total / keep).alias("most"), F.least(F.lit(1.0), F.lit(keep)).alias("chance"))
    for _ in range(rounds):
        cells = cells.withColumn("off", F.lit(0.0))
        for name in names:
            fitted, full = F.col("most") * F.col("chance"), F.col("chance") >= 1 - 1e-12
            sums = cells.groupBy(name).agg(F.sum(F.when(full, fitted).otherwise(0.0)).alias("held"), F.sum(F.when(full, 0.0).otherwise(fitted)).alias("free"))
            down = F.when(F.col("held") + F.col("free") > 0, F.col("target") / (F.col("held") + F.col("free"))).otherwise(1.0)
            up = F.when(F.col("free") > 0, (F.col("target") - F.col("held")) / F.col("free")).otherwise(1.0)
            factors = sums.join(margins[name], name).select(name, F.when(down < 1, down).otherwise(up).alias("factor"))
            chance = F.when(full & (F.col("factor") >= 1), F.col("chance")).otherwise(F.least(F.lit(1.0), F.col("chance") * F.col("factor")))
            off = F.greatest("off", F.abs(F.col("factor") - 1))
            cells = cells.join(factors, name).select(*names, "most", chance.alias("chance"), off.alias("off"))
        cells = stored(cells, "raked")
        if (cells.agg(F.max("off")).first()[0] or 0.0) < close:
            break
    chance = F.when(F.col("most") <= 0, 0.0).when(F.col("chance") > 1 - 1e-9, 1.0).otherwise(F.col("chance"))
    return cells.select(*names, chance.alias("sampling_probability"))


def kind_of_writing(text: Column) -> Column:
    """A coarse topic taken from a text's form: figures, listings, notes, articles or long works."""
    length = F.length(text)
    share = lambda characters: (length - F.length(F.translate(text, characters, ""))) / length
    return (F.when(F.coalesce(length, F.lit(0)) == 0, "empty").when(share("0123456789") >= 0.05, "figures")
            .when(share("\n|") >= 0.02, "listing").when(length < 500, "note").when(length < 10_000, "article").otherwise("long work"))
