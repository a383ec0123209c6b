"""Turning raw chat transcripts into canonical turns.

Transcripts mark speakers in many ways, and not at every turn. A hidden Markov
model reads each line as a sign of what it is (who speaks, and whether the turn begins
there), and the Viterbi path gives the most likely speakers of the whole
transcript. Its tables are counted from transcripts whose speakers are known.
"""

from __future__ import annotations

import re
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: A line begins a role's turn, or continues it.
STATES = tuple(product(ROLES, (True, False)))

MARKER = re.compile(r"^\s*(?:[#>*\[]+\s*)?([A-Za-z][A-Za-z ]{0,15}?)\s*(?:\]|\*\*)?\s*:\s*(?:\*\*)?\s*")
# Names that transcripts give their speakers.
NAMES = {
    "user": ("user", "human", "customer", "question", "q", "me", "you"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model"),
    "system": ("system", "instructions", "context", "prompt"),
}
SPEAKER = {name: role for role, names in NAMES.items() for name in names}
SIGNS = tuple(product((*ROLES, "none"), (False, True), (False, True)))


def signs(lines: list[str]) -> list[int]:
    """What each line shows: the marker it begins with, whether a blank line (or nothing) is above it, whether it is long."""
    found, blank = [], True
    for line in lines:
        marker = MARKER.match(line)
        role = SPEAKER.get(marker[1].lower(), "none") if marker else "none"
        found.append(SIGNS.index((role, blank, len(line) > 200)))
        blank = not line.strip()
    return found


class RoleModel(NamedTuple):
    """Log probabilities of the first state, of each state after each, and of each sign in each state."""

    first: np.ndarray
    follow: np.ndarray
    show: np.ndarray

    def states(self, seen: list[int]) -> list[int]:
        """The most likely states behind ``seen`` (Viterbi)."""
        if not seen:
            return []
        best, back = self.first + self.show[:, seen[0]], []
        for sign in seen[1:]:
            ways = best[:, None] + self.follow
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + self.show[:, sign]
        path = [int(best.argmax())]
        for came in reversed(back):
            path.append(int(came[path[-1]]))
        return path[::-1]


def turns(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """(role, text) of each turn; speaker markers and surrounding blanks are dropped, all other text is kept."""
    lines = (text or "").split("\n")
    if not (text or "").strip():
        return []
    out: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, model.states(signs(lines)), strict=True):
        role, begins = STATES[state]
        if begins or not out or out[-1][0] != role:
            marker = MARKER.match(line)
            out.append((role, [line[marker.end() :] if marker and marker[1].lower() in SPEAKER else line]))
        else:
            out[-1][1].append(line)
    return [(role, "\n".join(body).strip()) for role, body in out]


def rendered(parts: list[tuple[str, str]]) -> str:
    """Canonical text of a conversation: each turn under its role's header, closed by an end mark.

    A ``<|`` inside a turn gets another bar, so that no text can pass for a mark; :func:`parsed` takes it away again.
    """
    return "".join(f"<|{role}|>\n{body.replace('<|', '<||')}\n<|end|>\n" for role, body in parts)


def parsed(chat: str) -> list[tuple[str, str]]:
    """The (role, text) turns that :func:`rendered` made ``chat`` of."""
    return [(role, body.replace("<||", "<|")) for role, body in re.findall(r"<\|(\w+)\|>\n(.*?)\n<\|end\|>\n", chat, re.DOTALL)]


def fit_roles(known: DataFrame) -> RoleModel:
    """Count a model from transcripts whose speakers are known.

    ``known`` has one row per transcript: ``text`` and ``roles``, an array with an entry per line, the role
    whose turn begins there or null where a turn goes on. Counting runs where the rows are; only the tables'
    counts are fetched, whose number is fixed. Rows without text or roles, or of unequal length, are left out.
    """

    def count(batches):
        first, follow, show = np.zeros(len(STATES)), np.zeros((len(STATES),) * 2), np.zeros((len(STATES), len(SIGNS)))
        for batch in batches:
            for text, roles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                lines, path, role = (text or "").split("\n"), [], None
                if not roles or len(roles) != len(lines) or roles[0] not in ROLES:
                    continue
                for begun in roles:
                    role = begun or role
                    path.append(STATES.index((role, begun is not None)))
                first[path[0]] += 1
                np.add.at(follow, (path[:-1], path[1:]), 1)
                np.add.at(show, (path, signs(lines)), 1)
        counts = np.concatenate([t.ravel() for t in (first, follow, show)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts))), pa.array(counts)], names=["cell", "n"])

    cells = known.select("text", "roles").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").collect()
    size = len(STATES)
    counts = np.array([row["n"] for row in cells] or np.zeros(size + size**2 + size * len(SIGNS))) + 0.1
    first, follow, show = counts[:size], counts[size : size + size**2].reshape(size, size), counts[size + size**2 :].reshape(size, -1)
    return RoleModel(*(np.log(t / t.sum(axis=-1, keepdims=True)) for t in (first, follow, show)))


def format_transcripts(transcripts: DataFrame, model: RoleModel, id_col: str = "conv_id", text_col: str = "text") -> DataFrame:
    """Recover the turns of each transcript and render them canonically.

    Returns ``id_col``, ``n_turns``, ``roles`` (of the turns, in order) and ``chat``. Null, empty and blank transcripts have no
    turns and an empty ``chat``. Null ids and repeated rows stay as they are.
    """

    def form(batches):
        for batch in batches:
            found = [turns(text.as_py(), model) for text in batch.column(1)]
            columns = [pa.array([len(t) for t in found], pa.int64()), pa.array([[r for r, _ in t] for t in found], pa.list_(pa.string())), pa.array([rendered(t) for t in found], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "n_turns", "roles", "chat"])

    return transcripts.select(F.col(id_col).cast("long"), text_col).mapInArrow(form, f"`{id_col}` long, n_turns long, roles array<string>, chat string")
