"""Chat turns from plain transcripts whose roles are marked loosely or not at all.

A hidden Markov model reads a transcript line by line. Its hidden states are
the speaker's role and whether the line opens a turn; what it sees of a line is
its speaker marker ("User:", "AI:", an unknown name), whether a blank line came
before, whether it ends as a question, and its length. The probabilities are
counted on transcripts with known roles. Viterbi's algorithm finds the likeliest
roles of all lines together, so an unmarked line is read in the light of its
neighbours. The turns are then rendered in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridekit.llm.storage import id_text

ROLES = ("system", "user", "assistant")
#: Hidden states: each role's opening line, then each role's further lines.
STATES = 2 * len(ROLES)
#: Words that usually stand for a role before a colon.
SPEAKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "q": "user", "question": "user", "customer": "user", "me": "user",
    "assistant": "assistant", "ai": "assistant", "a": "assistant", "answer": "assistant", "bot": "assistant",
    "model": "assistant", "agent": "assistant",
}
MARKER = re.compile(r"\s*[\[(*#>]*\s*([^\W\d_][\w .'-]{0,23}?)\s*[\])*]*\s*:(?!//)\s*[*]*\s*")
#: Values of the marker feature beyond no marker and a role's name: the first name that recurs, another one, and a name met once.
FIRST_NAME, OTHER_NAME, SINGLE_NAME = len(ROLES) + 1, len(ROLES) + 2, len(ROLES) + 3
#: Number of values of each feature: marker, blank line before, question, length.
VALUES = (len(ROLES) + 4, 2, 2, 4)


@dataclass(frozen=True)
class Line:
    """A non-blank line of a transcript: where its text starts behind a speaker marker, and the blank lines before it."""

    text: str
    start: int
    before: tuple[str, ...]


def read_lines(text: str) -> tuple[list[Line], np.ndarray]:
    """The non-blank lines and each line's features."""
    lines, markers, blank = [], [], []
    for line in re.split(r"\r?\n", text):
        if not line.strip():
            blank.append(line)
            continue
        match = MARKER.match(line)
        name = match[1].lower() if match else None
        if name not in SPEAKERS and match and len(name.split()) > 2:
            name = None
        lines.append(Line(line, match.end() if name else 0, tuple(blank) if lines else ()))
        markers.append(name)
        blank = []
    names = [n for n in markers if n and n not in SPEAKERS]
    seen = []
    for line, name in zip(lines, markers, strict=True):
        marker = 0
        if name in SPEAKERS:
            marker = 1 + ROLES.index(SPEAKERS[name])
        elif name:
            marker = SINGLE_NAME if names.count(name) == 1 else FIRST_NAME if name == names[0] else OTHER_NAME
        said = line.text[line.start:]
        seen.append((marker, int(bool(line.before)), int(said.rstrip().endswith("?")), min(3, len(said).bit_length() // 3)))
    return lines, np.array(seen, dtype=np.int64).reshape(-1, len(VALUES))


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities: of the first state, from state to state, and of features in each state."""

    start: np.ndarray
    step: np.ndarray
    seen: tuple[np.ndarray, ...]

    @staticmethod
    def from_counts(counts: dict[tuple[str, int, int], int]) -> RoleModel:
        """From how often each (table, state, value) was met; every possible case counts one more.

        A marker that stands for a role counts for it twenty times more, so that
        it is believed even where the examples have few markers; a name met once
        counts as much for a further line, since it may as well be a heading.
        """
        def table(name: str, width: int, rows: int = STATES) -> np.ndarray:
            out = np.ones((rows, width))
            for (kind, row, column), n in counts.items():
                if kind == name:
                    out[row, column] += n
            return out
        seen = [table(f"seen{i}", width) for i, width in enumerate(VALUES)]
        for role in range(len(ROLES)):
            seen[0][role, 1 + role] += 20
            seen[0][len(ROLES) + role, SINGLE_NAME] += 20
        step = table("step", STATES)
        for role in range(len(ROLES)):  # further lines only follow lines of the same role
            step[[s for s in range(STATES) if s % len(ROLES) != role], len(ROLES) + role] = 0
        start = table("start", STATES, 1)
        start[:, len(ROLES):] = 0
        with np.errstate(divide="ignore"):
            return RoleModel(np.log(start / start.sum())[0], np.log(step / step.sum(axis=1, keepdims=True)),
                             tuple(np.log(t / t.sum(axis=1, keepdims=True)) for t in seen))

    def states(self, features: np.ndarray) -> np.ndarray:
        """The likeliest sequence of states for the lines' features (Viterbi)."""
        if not len(features):
            return np.zeros(0, np.int64)
        emitted = sum(self.seen[i][:, features[:, i]] for i in range(len(VALUES))).T
        score, back = self.start + emitted[0], np.zeros((len(features), STATES), np.int64)
        for i in range(1, len(features)):
            ways = score[:, None] + self.step
            back[i] = ways.argmax(axis=0)
            score = ways.max(axis=0) + emitted[i]
        out = np.zeros(len(features), np.int64)
        out[-1] = score.argmax()
        for i in range(len(features) - 1, 0, -1):
            out[i - 1] = back[i, out[i]]
        return out


def train_roles(examples: DataFrame, *, text: str = "text", states: str = "states") -> RoleModel:
    """Count a :class:`RoleModel` over transcripts whose line states are known.

    ``states`` is an array with the state of each non-blank line: the role's
    number in :data:`ROLES`, plus ``len(ROLES)`` if the line continues a turn.
    Only the counts, a few hundred numbers, reach the driver.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cells = []
            for content, known in zip(frame["text"], frame["states"], strict=True):
                _, features = read_lines(content)
                if len(features) != len(known) or not len(known):
                    continue  # the states belong to other lines
                known = [int(s) for s in known]
                cells.append(("start", 0, known[0]))
                cells += [("step", a, b) for a, b in zip(known, known[1:], strict=False)]
                cells += [(f"seen{i}", s, int(f[i])) for s, f in zip(known, features, strict=True) for i in range(len(VALUES))]
            yield pd.DataFrame(cells, columns=["kind", "row", "column"]).value_counts().rename("n").reset_index()

    rows = examples.select(F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(
        F.col(states).cast("array<int>"), F.array().cast("array<int>")).alias("states"))
    counts = rows.mapInPandas(count, "kind string, row int, column int, n long").groupBy("kind", "row", "column").agg(
        F.sum("n").alias("n"))
    return RoleModel.from_counts({(r["kind"], r["row"], r["column"]): r["n"] for r in counts.collect()})


def render(turns: list[tuple[str, str]]) -> str:
    r"""The canonical form: each turn between a role line and an end mark.

    A text's own ``<|`` is written ``<\|`` (and ``<\|`` as ``<\\|``, and so on), so no text can forge a turn.
    """
    return "".join(f"<|{role}|>\n{re.sub(r'<(\\*)\|', r'<\1\\|', text)}\n<|end|>\n" for role, text in turns)


def turns_of(lines: list[Line], states: list[int], features: np.ndarray) -> list[tuple[str, str]]:
    """Role and text of each turn.

    Only a marker that opens a turn is taken off, and only if it names a role or
    a speaker that recurs. All else stays as it was, blank lines inside a turn included.
    """
    turns: list[tuple[str, list[str]]] = []
    for state, line, marker in zip(states, lines, features[:, 0].tolist(), strict=True):
        if state < len(ROLES):
            turns.append((ROLES[state], [line.text[line.start:] if marker != SINGLE_NAME else line.text]))
        else:
            turns[-1][1].extend([*line.before, line.text])
    return [(role, "\n".join(text)) for role, text in turns]


def format_transcripts(docs: DataFrame, model: RoleModel, *, id: str = "conv_id", text: str = "text") -> DataFrame:
    """Recover the turns of every transcript.

    One row per input row: ``conv_id``, ``states`` (of its non-blank lines),
    ``roles`` (of its turns) and ``chat``, the turns in canonical form. A null or
    blank transcript has no turns.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for conv_id, content in zip(frame["conv_id"], frame["text"], strict=True):
                lines, features = read_lines(content)
                states = model.states(features).tolist()
                turns = turns_of(lines, states, features)
                out.append((conv_id, states, [role for role, _ in turns], render(turns)))
            yield pd.DataFrame(out, columns=["conv_id", "states", "roles", "chat"])

    found = docs.select(id_text(id).alias("conv_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInPandas(
        parse, "conv_id string, states array<int>, roles array<string>, chat string")
    return found.withColumn("conv_id", F.col("conv_id").cast("long"))
