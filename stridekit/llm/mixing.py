"""A training mixture that meets word budgets per source.

Subset-sum budget fitting: documents of equal length are interchangeable for a
budget, so each source is reduced to a count of documents per exact length.
Whole passes over the source and an equal share of every length come first; a
bounded-knapsack dynamic programme then fills the small rest of the budget,
usually to the word. Where that misses, a small budget is fitted as a whole by
the same programme; for a large one the longest documents are chosen first, by
the sums they can have together, and the others fill what is left. Which
documents of a length are taken is decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stridekit.llm.storage import WORD, group_key, id_text, stored

#: After equal shares, the dynamic programme fills at most this many words of budget.
FINE_WORDS = 65_536
#: If they miss, it fits budgets of up to so many words (in units that all lengths share) as a whole.
WHOLE_WORDS = 1 << 22
#: Beyond that, longer documents and always the longest ones are chosen by their sums.
LONG_WORDS = FINE_WORDS // 2
#: Of so many long documents, all sums are considered, as pairs of the sums of each half.
LONG_DOCUMENTS = 32
#: If there are more, so many are chosen anew at a time, so often.
ROUNDS = 8
#: Choices of long documents for which the others are fitted, unless one meets the budget before.
TRIES = 256
#: Slices of the seeded order of the documents of one source and length.
SLICES = 256


def _sums(words: np.ndarray) -> np.ndarray:
    """The sums of all subsets; bit i of the index says whether document i is in."""
    out = np.zeros(1, dtype=np.int64)
    for size in words:
        out = np.concatenate([out, out + size])
    return out


def _long_choices(words: np.ndarray, budget: int, short: np.ndarray, short_words: int, wanted: float) -> Iterator[tuple[np.ndarray, int]]:
    """Which of the long documents to take, the most promising choices first, and the most words each can lead to.

    ``short`` are the sizes of the other documents and ``short_words`` all their
    words. Choices that promise the same come by their distance from ``wanted`` words.
    """
    half = len(words) // 2
    low, high = _sums(words[:half]), _sums(words[half:])
    order = np.argsort(high, kind="stable")
    # With each sum of one half, those of the other that come closest to the budget and to the wanted words: all, if they are few.
    near = np.arange(-1 - FINE_WORDS // len(low), 1 + FINE_WORDS // len(low))
    near = near[np.abs(near) <= len(high)]
    places = np.concatenate([np.searchsorted(high[order], most - low, side="right")[:, None] + near for most in (budget, wanted)], axis=1)
    second = order[np.clip(places, 0, len(high) - 1)].ravel()
    first = np.repeat(np.arange(len(low)), places.shape[1])
    sums, at = np.unique(low[first] + high[second], return_index=True)
    sums, at = sums[sums <= budget], at[sums <= budget]
    unit = int(np.gcd.reduce(short)) or 1  # the short documents can only have multiples of it
    reach = sums + np.minimum(short_words, (budget - sums) // unit * unit)
    for i in np.lexsort((np.abs(sums - wanted), -reach)):
        mask = int(first[at[i]]) | int(second[at[i]]) << half
        yield np.array([mask >> k & 1 for k in range(len(words))], dtype=bool), int(reach[i])


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come closest to ``budget`` from below.

    ``sizes`` are distinct and positive. If equal shares of all lengths don't
    lead to the budget, budgets of up to ``WHOLE_WORDS`` are fitted exactly. In
    larger ones the longest documents are chosen first and may displace shorter
    ones. If there are more than ``LONG_DOCUMENTS`` of them, so many are chosen anew
    at a time, taken ones and others, until the budget is met or ``ROUNDS`` are over.
    """
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    best = _share_out(sizes, counts, budget)
    most = int((sizes * best).sum())
    unit = int(np.gcd.reduce(sizes))
    if most > budget - unit:
        return best
    if budget // unit <= WHOLE_WORDS:
        return _fill(sizes // unit, counts, budget // unit)
    longest = np.argsort(-sizes, kind="stable")
    enough = np.searchsorted(counts[longest].cumsum(), LONG_DOCUMENTS)
    is_long = sizes >= min(LONG_WORDS, sizes[longest[min(enough, len(sizes) - 1)]])
    which = np.repeat(np.flatnonzero(is_long), counts[is_long])  # one entry per long document
    place = np.concatenate([np.arange(n) for n in counts[is_long]])
    short, number = sizes[~is_long], counts[~is_long]
    short_words = int((short * number).sum())
    random = np.random.default_rng(0)
    for _ in range(ROUNDS if len(which) > LONG_DOCUMENTS else 1):
        mixed = random.permutation(len(which))
        inside = (place < best[which])[mixed]
        ins, outs = mixed[inside], mixed[~inside]
        ins = ins[:max(LONG_DOCUMENTS // 2, LONG_DOCUMENTS - len(outs))]
        core = which[np.concatenate([ins, outs[:LONG_DOCUMENTS - len(ins)]])]
        fixed = np.where(is_long, best, 0)
        np.subtract.at(fixed, which[ins], 1)
        given = int((sizes * fixed).sum())
        wanted = (total - short_words) * (budget / total) - given
        for tries, (chosen, reach) in enumerate(_long_choices(sizes[core], budget - given, short, short_words, wanted)):
            if given + reach <= most or tries >= TRIES:
                break
            taken = fixed.copy()
            np.add.at(taken, core[chosen], 1)
            taken[~is_long] = _share_out(short, number, budget - int((sizes * taken).sum()))
            if (words := int((sizes * taken).sum())) > most:
                best, most = taken, words
        if most == budget:
            break
    return best


def _share_out(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """An equal share of every size, and of the remaining documents those that fill the rest."""
    total = int((sizes * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):  # less than one document of each size is missing
        more = min(counts[i] - taken[i], max(0, left - FINE_WORDS // 2) // sizes[i])
        taken[i] += more
        left -= int(more * sizes[i])
    return taken + _fill(sizes, counts - taken, min(left, FINE_WORDS))


def _fill(sizes: np.ndarray, counts: np.ndarray, left: int) -> np.ndarray:
    """The documents whose words come closest to ``left`` from below (bounded knapsack)."""
    taken = np.zeros(len(sizes), dtype=np.int64)
    # reached[w]: some documents have w words together; by[w]: the last bundle among them.
    reached = np.zeros(left + 1, dtype=bool)
    reached[0] = True
    by = np.full(left + 1, -1, dtype=np.int32)
    bundles: list[tuple[int, int]] = []
    for i in np.argsort(sizes, kind="stable"):
        if reached[left] or sizes[i] > left:
            break
        spare, bundle = min(int(counts[i]), left // int(sizes[i])), 1
        while spare > 0:  # bundles of 1, 2, 4, ... documents compose any number up to spare
            bundle = min(bundle, spare)
            words = int(sizes[i]) * bundle
            new = np.flatnonzero(reached[:left + 1 - words] & ~reached[words:]) + words
            reached[new] = True
            by[new] = len(bundles)
            bundles.append((i, bundle))
            spare -= bundle
            bundle *= 2
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, bundle = bundles[by[at]]
        taken[i] += bundle
        at -= int(sizes[i]) * bundle
    return taken


def source_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words that each source should give: all words shared by weight, none above ``most`` times its own.

    ``sources`` has a row per source (``_source``, ``source_size``). What a
    capped source can't give is shared among the others by weight. Sorted by
    the level at which they reach their cap, sources are capped up to the first
    one that stays below it at the level the rest would have.
    """
    # One row per source: small, whatever the number of documents.
    number = F.row_number().over(Window.orderBy("_source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    out = sources.withColumn("_weight", weight.cast("double"))
    out = out.withColumns({"_cap": F.col("source_size") * float(most)})
    out = out.withColumn("_full_at", F.col("_cap") / F.col("_weight"))
    order = Window.orderBy("_full_at", "_source")
    capped = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    out = out.withColumn("_level", (F.sum("source_size").over(everything) - capped) / open_weight)
    level = F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_source", "_level"))).over(everything)
    return out.withColumn("target", F.least("_cap", level["_level"] * F.col("_weight"))).select(
        "_source", "source_size", "target")


def mix_documents(docs: DataFrame, *, id: str = "doc_id", text: str = "text", source: str = "source",
                  weights: tuple[int, ...] = (5, 2, 1), most: int = 3, seed: int = 42) -> DataFrame:
    """How often the mixture takes each document.

    ``weights`` go to the sources in code-point order, null last, over and
    over. One row per input row: ``doc_id``, ``size`` (words), ``source_size``
    and ``target`` (words of its source and of what the mixture wants of it),
    ``copies`` (0 to ``most``) and ``taken`` (``copies`` times ``size``). Null
    and empty texts have no words; they come along with every whole pass over
    their source. Repeated rows count as documents of their own. The same rows
    and seed give the same mixture.
    """
    rows = stored(docs.select(
        F.col(id).alias("doc_id"), group_key(source).alias("_source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id)).alias("_order")), "mixing-sizes")
    rows = rows.withColumn("_slice", F.shiftrightunsigned("_order", 56))
    slices = rows.groupBy("_source", "size", "_slice").agg(F.count("*").alias("_n"))
    lengths = rows.groupBy("_source", "size").agg(F.count("*").alias("_count"))
    sources = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, most)

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        """From a source's lengths, how many documents of each get one copy more than the whole passes."""
        words, target = int(frame["source_size"].iloc[0]), float(frame["target"].iloc[0])
        passes = min(most, int(target // words)) if words else 0
        extra = np.zeros(len(frame), dtype=np.int64)
        real = (frame["size"] > 0).to_numpy()
        if words and passes < most:
            extra[real] = fill_budget(frame["size"].to_numpy()[real], frame["_count"].to_numpy()[real],
                                      int(target - passes * words))
        return frame.assign(_passes=passes, _extra=extra)[["_source", "size", "source_size", "target", "_passes", "_extra"]]

    chosen = lengths.join(targets, "_source").groupBy("_source").applyInPandas(
        choose, "_source string, size long, source_size long, target double, _passes int, _extra long")
    # Hand each length's extra copies to its slices in order; a slice holds few documents.
    earlier = Window.partitionBy("_source", "size").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .join(chosen, ["_source", "size"]).withColumn("_extra", F.col("_extra") - F.col("_before")).drop("_n", "_before"))
    place = F.row_number().over(Window.partitionBy("_source", "size", "_slice").orderBy("_order", "doc_id"))
    copies = F.col("_passes") + (F.col("_place") <= F.col("_extra")).cast("int")
    return (rows.withColumn("_place", place).join(slices, ["_source", "size", "_slice"]).withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixture(docs: DataFrame, *, id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mixture itself: every row of ``docs`` as many times as :func:`mix_documents` takes it."""
    # Rows are wrapped, so that their column names can't clash with those used here, and told apart by id, source and text.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(id_text(id), F.lit("")).alias("name"),
                       F.xxhash64(text, group_key(source)).alias("key"))
    named = rows.select(F.struct("name", "key").alias("doc_id"), F.col(f"row.{text}").alias("text"), F.col(f"row.{source}").alias("source"))
    copies = (mix_documents(named, **options).groupBy(F.col("doc_id.name").alias("name"), F.col("doc_id.key").alias("key"))
              .agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")))
    # Equal rows share their copies.
    place = F.row_number().over(Window.partitionBy("name", "key").orderBy(F.lit(0)))
    own = F.expr("copies div rows") + (F.col("place") <= F.col("copies") % F.col("rows")).cast("int")
    return (rows.join(copies.where("copies > 0"), ["name", "key"]).withColumn("place", place).withColumn("own", own).where("own > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "own"))).select("row.*"))
