"""Recovers speakers from plain transcripts and renders them as chat turns.

Transcripts mark their speakers in many ways, and often leave a marker out. A
hidden Markov model reads a transcript line by line: its states are the roles,
each as the start or the inside of a turn, and each line shows a speaker
marker, whether it follows an empty line, and a few traits of its text. The
Viterbi path gives the most likely roles for the whole transcript at once, so a
line without a marker is judged by its neighbours.

The model starts from rough chances and learns the corpus's habits by Viterbi
training: decode all transcripts, count, repeat. Only the counts, some dozen
numbers, leave the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.common import slices, texts

ROLES = ("system", "user", "assistant")
# Names that transcripts give their speakers, by role.
SPEAKERS = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "question", "q", "me", "prompt"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model", "support"),
}
MARKER = re.compile(r"\s*[*#\[<|(]*\s*([^\W\d_]{1,20})(?:\s+\d+)?\s*[*\])|>]*\s*[:>]+\**\s?", re.UNICODE)
MARKS = (*ROLES, "other", "none")
# What a line shows, and how many values each trait has: marker, follows an empty line, question, length.
TRAITS = {"mark": len(MARKS), "gap": 2, "question": 2, "length": 3}
STATES = 2 * len(ROLES)  # role r starts a turn in state 2r and continues it in state 2r + 1


@dataclass(frozen=True)
class Model:
    """Logarithmic chances of the first state, of each next state, and of each trait's values."""

    first: np.ndarray
    step: np.ndarray
    shows: tuple[np.ndarray, ...]


def from_counts(first: np.ndarray, step: np.ndarray, shows: list[np.ndarray]) -> Model:
    def logs(counts: np.ndarray) -> np.ndarray:
        return np.log(counts / counts.sum(-1, keepdims=True))

    return Model(logs(first), logs(step), tuple(map(logs, shows)))


def rough_counts() -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Where training starts: speakers alternate, markers name their role, turns go on for a few lines."""
    first = np.array([3.0, 0.01, 6.0, 0.01, 1.0, 0.01])
    step = np.full((STATES, STATES), 0.01)
    for role, following in enumerate(((0.05, 8, 1), (0.02, 0.4, 8), (0.02, 8, 0.4))):
        for state in (2 * role, 2 * role + 1):
            step[state, ::2] = following
            step[state, 2 * role + 1] = 8
    mark = np.full((STATES, len(MARKS)), 0.02)
    for role in range(len(ROLES)):
        mark[2 * role, [role, 3, 4]] = 8, 1, 1.5
        mark[2 * role + 1, [3, 4]] = 0.2, 10
    start = np.arange(STATES)[:, None] % 2 == 0
    gap = np.where(start, [4.0, 6.0], [9.5, 0.5])
    question, length = np.full((STATES, 2), 5.0), np.full((STATES, 3), 3.0)
    question[2:4, 1] += 3
    return first, step, [mark, gap, question, length]


def read_lines(text: str) -> tuple[list[tuple[str, str]], np.ndarray]:
    """The non-empty lines without their markers, each after the empty lines before it, and each line's traits."""
    lines, seen, blank = [], [], ""
    for line in text.split("\n"):
        if not line.strip():
            blank += line + "\n"
            continue
        found = MARKER.match(line)
        name = found[1].lower() if found else ""
        mark = next((r for r, role in enumerate(ROLES) if name in SPEAKERS[role]), 3 if found else 4)
        lines.append((blank, line[found.end() :] if found and mark < 3 else line))
        seen.append((mark, int(blank != ""), int(line.rstrip().endswith("?")), min(len(line) // 120, 2)))
        blank = ""
    return lines, np.array(seen, np.int64).reshape(-1, len(TRAITS))


def viterbi(model: Model, seen: np.ndarray) -> np.ndarray:
    """The most likely states for a transcript's lines; ties go to the first state."""
    shown = sum(table[:, values].T for table, values in zip(model.shows, seen.T))
    best, back = model.first + shown[0], np.zeros(shown.shape, np.int64)
    for i in range(1, len(shown)):
        ways = best[:, None] + model.step
        back[i] = ways.argmax(0)
        best = ways.max(0) + shown[i]
    path = np.empty(len(shown), np.int64)
    path[-1] = best.argmax()
    for i in range(len(shown) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def train(transcripts: DataFrame, rounds: int = 2) -> Model:
    """Fit the model to all transcripts (one column ``text``)."""
    first, step, shows = rough_counts()
    shapes = [first.shape, step.shape, *(t.shape for t in shows)]
    edges = np.cumsum([0, *(int(np.prod(s)) for s in shapes)])
    prior = np.concatenate([x.ravel() for x in (first, step, *shows)])
    counts = prior
    for _ in range(rounds):
        parts = [counts[i:j].reshape(s) for i, j, s in zip(edges, edges[1:], shapes)]
        model = from_counts(parts[0], parts[1], parts[2:])

        def tally(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = [np.zeros(s) for s in shapes]
            for batch in batches:
                for text in (t for part in slices(batch, "text") for t in texts(part, "text")):
                    seen = read_lines(text)[1]
                    if len(seen):
                        path = viterbi(model, seen)
                        total[0][path[0]] += 1
                        np.add.at(total[1], (path[:-1], path[1:]), 1)
                        for table, values in zip(total[2:], seen.T):
                            np.add.at(table, (path, values), 1)
            flat = np.concatenate([t.ravel() for t in total])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "number"])

        sums = transcripts.mapInArrow(tally, "place long, number double").groupBy("place").agg(F.sum("number")).collect()
        counts = prior.copy()
        for place, number in sums:
            counts[place] += number
    parts = [counts[i:j].reshape(s) for i, j, s in zip(edges, edges[1:], shapes)]
    return from_counts(parts[0], parts[1], parts[2:])


def turns(model: Model, text: str) -> list[dict[str, str]]:
    """The transcript's turns in order: role and text, markers removed.

    A text keeps its indentation and the empty lines inside it; those between turns belong to none.
    """
    lines, seen = read_lines(text)
    found: list[dict[str, str]] = []
    for (blank, line), state in zip(lines, viterbi(model, seen).tolist() if lines else []):
        role = ROLES[state // 2]
        if state % 2 and found and found[-1]["role"] == role:
            found[-1]["text"] += "\n" + blank + line
        else:
            found.append({"role": role, "text": line})
    return found


def render(messages: list[dict[str, str]]) -> str:
    """Canonical text of a chat. Turn marks inside a text are broken up, so that it cannot forge a turn."""
    return "".join(f"<|{m['role']}|>\n{m['text'].replace('<|', '< |')}\n<|end|>\n" for m in messages)


def chats(transcripts: DataFrame, id_col: str, text_col: str = "text", rounds: int = 2) -> DataFrame:
    """(``id_col``, messages, chat) for every row of ``transcripts``.

    ``messages`` lists role and text of each turn, ``chat`` is their canonical
    rendering. Null, empty and blank transcripts have no turns and an empty chat.
    Rows are judged one by one, repeated ids included; an empty table gives no rows.
    """
    source = transcripts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model = train(source.select("text"), rounds)
    kind = source.schema["id"].dataType.simpleString()
    message = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [turns(model, t) for t in texts(part, "text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(found, message), pa.array(map(render, found), pa.string())], ["id", "messages", "chat"]
                )

    return source.mapInArrow(run, f"id {kind}, messages array<struct<role: string, text: string>>, chat string").withColumnRenamed("id", id_col)
