"""Spelling variants: words one edit apart, each led to the common form it probably stands for.

Near words are found by finite-state composition. The vocabulary's minimised
acceptor is composed with a transducer that makes exactly one edit, and with the
acceptor again; the pairs that the composed machine accepts are the near words.
The machine is divided by its initial states. Two words one edit apart share
their first half or their last half, so each half of a word leads to a state
of the acceptor (of reversed words for last halves) from which only the few words
with that half and about the same length are left. Tasks build and compose the
acceptor from such a state only; no task sees the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.llm.storage import stored

#: Letters of words: basic Latin and those of the Latin-1 block.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
#: Pairs that a task hands on at a time.
PAIRS = 10_000

#: A state of an acceptor: the next state by letter; the key "" marks a state where words may end.
State = dict


def acceptor(words: Iterable[str]) -> State:
    """The initial state of the minimal acceptor of distinct words in code-point order.

    States that lead to the same endings are merged as soon as no further word
    can change them, so only the minimal machine is ever in memory.
    """
    known: dict[tuple, State] = {}
    last, path = "", [{}]

    def settle(length: int) -> None:
        while len(path) > length + 1:
            state = path.pop()
            path[-1][last[len(path) - 1]] = known.setdefault(tuple((c, id(s)) for c, s in state.items()), state)

    end: State = {}
    for word in words:
        same = 0
        while same < min(len(last), len(word)) and last[same] == word[same]:
            same += 1
        settle(same)
        path.extend({} for _ in word[same:])
        path[-1][""] = end
        last = word
    settle(0)
    return path[0]


def _common(p: State, q: State, first_not: str = "") -> Iterator[str]:
    """Endings accepted from both states, except those that begin with ``first_not``."""
    todo = [(p[c], q[c], (None, c)) for c in p if c in q and c and c != first_not]
    if "" in p and "" in q:
        yield ""
    while todo:
        p, q, path = todo.pop()
        for c in p:
            if c in q:
                if c:
                    todo.append((p[c], q[c], (path, c)))
                else:
                    yield _spell(path)


def _spell(path: tuple | None) -> str:
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


def one_edit_apart(words: State, longer: State) -> Iterator[tuple[str, str]]:
    """Pairs that differ by one replaced letter in ``words``, or by one that a word of ``longer`` has more; each pair once.

    This walks the composed machine: as long as no edit is made both sides read the
    same letters, and after it they must end alike. An inserted letter counts
    as the last of a run of equal ones, which leaves one way to accept a pair.
    """
    todo = [(words, longer, None)]
    while todo:
        p, q, path = todo.pop()
        letters = [c for c in p if c]
        for i, c in enumerate(letters):
            for d in letters[i + 1:]:
                for rest in _common(p[c], p[d]):
                    yield (head := _spell(path)) + c + rest, head + d + rest
            todo.append((p[c], q.get(c, {}), (path, c)))
        for c in q:
            for rest in _common(p, q[c], first_not=c) if c else ():
                yield (head := _spell(path)) + rest, head + c + rest


def word_runs(docs: DataFrame, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every occurrence of a word in the whole texts: ``doc_id`` and ``word``, A to Z in lower case."""
    capitals = "".join(map(chr, range(65, 91)))
    lower = F.translate(F.col(text), capitals, capitals.lower())
    return docs.select(F.col(id).alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs (``word``, ``near``) of a table of distinct words that are one edit apart, in both directions."""
    # A word of n letters meets others of n letters, and as the longer one those of n - 1.
    length = F.char_length("word")
    sides = F.explode(F.array(*[F.struct(F.lit(back).alias("back"), (length - more).alias("length"), F.lit(more).alias("more"))
                                for back in (False, True) for more in (0, 1)]))
    half = F.floor(F.col("length") / 2).cast("int")
    text = F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word"))
    starts = (vocabulary.select("word", sides.alias("s")).select("word", "s.*").withColumn("text", text)
              .select("back", "length", F.substring("text", F.lit(1), half).alias("half"), "more",
                      F.substring("text", half + 1, F.char_length("text")).alias("rest")))

    def compose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(frame.itertuples(index=False, name=None) for frame in frames)
        found = []
        for (back, _, half), group in groupby(rows, key=lambda row: row[:3]):
            first, second = next(group), next(group, None)
            if second is None:
                continue
            by_side = {more: acceptor(row[4] for row in part)
                       for more, part in groupby(chain((first, second), group), key=lambda row: row[3])}
            for one, other in one_edit_apart(by_side.get(0, {}), by_side.get(1, {})):
                one, other = half + one, half + other
                if back:
                    one, other = one[::-1], other[::-1]
                    if one[:len(half)] == other[:len(half)]:
                        continue  # their first halves are equal too
                found.append((one, other))
                if len(found) >= PAIRS:
                    yield pd.DataFrame(found, columns=["word", "near"])
                    found = []
        yield pd.DataFrame(found, columns=["word", "near"])

    start = ["back", "length", "half"]
    pairs = (starts.repartition(*start).sortWithinPartitions(*start, "more", "rest")
             .mapInPandas(compose, "word string, near string"))
    both = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"))))
    return pairs.select(both.alias("p")).select("p.*")


def spelling_variants(words: DataFrame, *, word: str = "word", least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The common form of every word that looks like a variant of one.

    ``words`` has a row per occurrence. Words of at least ``least_letters`` code
    points and ``least_count`` occurrences get one row each: ``word``, ``form`` (its
    most frequent near word if that occurs ``times`` as often; ties go to the first in
    code-point order; else null), ``root`` (where the forms of forms end; the word
    itself if it has none), ``n`` (occurrences), ``n_near`` (near words) and
    ``form_n``. Null words are passed over; other columns are not read.
    """
    vocabulary = stored(words.where(F.char_length(word) >= least_letters).groupBy(F.col(word).alias("word"))
                        .agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "vocabulary")
    frequent_first = F.min(F.struct((-F.col("n")).alias("n"), "near"))
    best = (near_words(vocabulary.select("word")).join(vocabulary.withColumnRenamed("word", "near"), "near")
            .groupBy("word").agg(F.count("*").alias("n_near"), frequent_first.alias("best")))
    is_form = -F.col("best.n") >= F.col("n") * times
    found = stored(vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "spelling")
    # Each round doubles the number of forms followed; a form is ``times`` as frequent, so there are few.
    roots, open_rows = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 1
    while open_rows:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        open_rows = roots.where("next IS NOT NULL").limit(1).count()
        roots = roots.drop("next")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
