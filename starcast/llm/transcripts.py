"""Parse plain-text transcripts into conversations in a canonical chat format.

A hidden Markov model labels each line. The hidden state is the speaker's role and whether the line
starts or continues a turn. The observations are the speaker marker (combined with whether a blank
line precedes it), the line length and the last character. Viterbi decoding finds the most likely
states, so roles are recovered even when speaker names are unknown or missing.
"""

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import batch_udf
from starcast.llm.columns import null_to_empty

# Common speaker aliases for each role.
ROLE_NAMES = {
    "system": ("system", "sys", "context", "developer"),
    "user": (
        "user",
        "human",
        "customer",
        "client",
        "instruction",
        "question",
        "q",
        "me",
    ),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "response",
        "answer",
        "a",
    ),
}
ROLES = tuple(ROLE_NAMES)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Matches speaker markers such as "Name: ", "### Name:", "**Name:** ", "[Name] ", "<Name> " and "<|Name|>".
_NAME = r"([^\W\d][\w.-]{0,19}(?: [\w.-]{1,20})?)"
_MARKER = re.compile(
    rf"(?:#{{1,6}} )?(?:\*\*)?{_NAME}(?::\*\*|\*\*:|:)(?: |$)|\[{_NAME}\]:?(?: |$)|<\|{_NAME}\|> ?|<{_NAME}> "
)
_FENCE = "```"
_LENGTH_BOUNDARIES = (1, 20, 60, 150, 400)
_ENDINGS = "?.!:"

# A marker ID is either an index into ROLES or one of these values.
_FIRST_SPEAKER, _SECOND_SPEAKER, _UNMARKED = range(len(ROLES), len(ROLES) + 3)
_FEATURE_SIZES = (2 * (_UNMARKED + 1), len(_LENGTH_BOUNDARIES) + 1, len(_ENDINGS) + 1)

# State 2 * role starts a turn and 2 * role + 1 continues it. An extra start state precedes the first line.
_N_STATES = _START = 2 * len(ROLES)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities: ``transitions[previous, state]`` and ``emissions[feature][value, state]``."""

    transitions: np.ndarray
    emissions: tuple[np.ndarray, ...]

    def likeliest_states(self, features: list[tuple[int, ...]]) -> list[int]:
        """Return the Viterbi path for a sequence of line features. Ties go to the lower state index."""
        if not features:
            return []
        emission_scores = sum(
            table[values] for table, values in zip(self.emissions, np.array(features).T)
        )
        scores = self.transitions[_START] + emission_scores[0]
        backpointers = []
        for line_scores in emission_scores[1:]:
            candidate_scores = scores[:, None] + self.transitions[:_START]
            backpointers.append(candidate_scores.argmax(axis=0).tolist())
            scores = candidate_scores.max(axis=0) + line_scores
        path = [int(scores.argmax())]
        for best_previous in reversed(backpointers):
            path.append(best_previous[path[-1]])
        return path[::-1]


@dataclass(frozen=True)
class _Line:
    number: int
    end: int
    marker_length: int
    features: tuple[int, int, int]


def fit_transcript_model(labelled_df: DataFrame) -> TranscriptModel:
    """Estimate transitions and emissions from ``transcript, turn_starts`` with add-one smoothing.

    ``turn_starts`` is an array of structs with a zero-based ``line`` and a ``role``. Null rows and turns
    whose role is null or not in ``ROLES`` are ignored. With no usable turns, all turn orders are equally likely.
    """
    events = batch_udf(_extract_events, "array<array<int>>")(
        F.struct(_normalize_transcript("transcript"), "turn_starts")
    )
    counts = [np.ones((size, _N_STATES)) for size in (_N_STATES + 1, *_FEATURE_SIZES)]
    for (table, value, state), n in (
        labelled_df.select(F.explode(events)).groupBy("col").count().collect()
    ):
        counts[table][value, state] += n

    transitions, *emissions = counts
    prev_state, state = np.indices(transitions.shape)
    is_allowed = (state % 2 == 0) | (state // 2 == prev_state // 2)
    transitions = np.log(
        transitions / (transitions * is_allowed).sum(axis=1, keepdims=True)
    )
    return TranscriptModel(
        np.where(is_allowed, transitions, -np.inf),
        tuple(np.log(n / n.sum(axis=0)) for n in emissions),
    )


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each ``transcript``, adding ``turns`` (structs of ``role, text``) and the rendered ``chat``.

    Every line belongs to exactly one turn. Speaker markers and surrounding blank lines are stripped, and
    line endings are normalized to ``\\n``. Turns never start inside a fenced code block. Null or blank
    transcripts have no turns and an empty chat. Duplicate rows are preserved, and empty input produces
    empty output.
    """
    parse_udf = batch_udf(
        partial(_parse_batch, model), "array<struct<role string, text string>>"
    )
    parsed = transcripts.withColumn(
        "turns", parse_udf(_normalize_transcript("transcript"))
    )
    return parsed.withColumn("chat", render_chat(F.col("turns")))


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML. Delimiters in the text are escaped with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(
            null_to_empty(turn["text"]), r"<(\|im_(?:start|end)\|>)", "< $1"
        )
        return F.concat(
            F.lit(TURN_START), turn["role"], F.lit("\n"), text, F.lit(f"{TURN_END}\n")
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _normalize_transcript(transcript_col: str) -> Column:
    return F.replace(
        F.make_valid_utf8(null_to_empty(transcript_col)), F.lit("\r\n"), F.lit("\n")
    )


def _extract_line_features(lines: list[str]) -> list[_Line]:
    """Extract the features of each non-blank line. A code block is treated as part of its opening line."""
    fences = [line_no for line_no, line in enumerate(lines) if line.count(_FENCE) % 2]
    block_ends = dict(zip(fences[::2], fences[1::2]))
    code_lines = {
        line_no
        for start, end in block_ends.items()
        for line_no in range(start + 1, end + 1)
    }
    matches = {
        n: _MARKER.match(line)
        for n, line in enumerate(lines)
        if line.strip() and n not in code_lines
    }
    names = {
        line_no: match[match.lastindex].lower()
        for line_no, match in matches.items()
        if match
    }
    markers = _markers_by_name(list(names.values()))

    observations = []
    for line_no, match in matches.items():
        marker = markers.get(names.get(line_no), _UNMARKED)
        marker_length = 0 if marker == _UNMARKED else match.end()
        text = lines[line_no][marker_length:].rstrip()
        features = (
            2 * marker + (line_no == 0 or not lines[line_no - 1].strip()),
            bisect(_LENGTH_BOUNDARIES, len(text)),
            _ENDINGS.find(text[-1:] or " ") + 1,
        )
        observations.append(
            _Line(
                line_no, block_ends.get(line_no, line_no) + 1, marker_length, features
            )
        )
    return observations


def _markers_by_name(names: list[str]) -> dict[str, int]:
    """Map known aliases to their roles, and the most frequent unknown names to any missing speakers."""
    markers = {
        name: n
        for n, role in enumerate(ROLES)
        for name in ROLE_NAMES[role]
        if name in names
    }
    matched_roles = {ROLES[role] for role in markers.values()}
    speakers = {"user": _FIRST_SPEAKER, "assistant": _SECOND_SPEAKER}
    missing = [
        speaker for role, speaker in speakers.items() if role not in matched_roles
    ]
    top_unknown = Counter(name for name in names if name not in markers).most_common(
        len(missing)
    )
    return markers | dict(
        zip(sorted((name for name, _ in top_unknown), key=names.index), missing)
    )


def _extract_events(batch: pa.Array) -> pa.Array:
    """Return ``[table, value, state]`` for every transition (table 0) and emission in each transcript."""

    def iter_events(transcript: str, turn_starts: list[dict] | None):
        start_roles = {
            start["line"]: start["role"] for start in turn_starts or () if start
        }
        role, prev_state, cursor = None, _START, 0
        for line in _extract_line_features(transcript.split("\n")):
            new_roles = [
                start_roles[n]
                for n in range(cursor, line.number + 1)
                if n in start_roles
            ]
            role, cursor = (new_roles[-1] if new_roles else role), line.number + 1
            state = 2 * ROLES.index(role) + (not new_roles) if role in ROLES else None
            if state is not None:
                values = enumerate((prev_state, *line.features))
                yield from (
                    [table, value, state]
                    for table, value in values
                    if value is not None
                )
            prev_state = state

    rows = zip(*(column.to_pylist() for column in batch.flatten()))
    return pa.array(
        [list(iter_events(*row)) for row in rows], pa.list_(pa.list_(pa.int32()))
    )


def _parse_batch(model: TranscriptModel, transcripts: pa.Array) -> pa.Array:
    def iter_turns(transcript: str):
        lines = transcript.split("\n")
        observations = _extract_line_features(lines)
        states = model.likeliest_states([line.features for line in observations])
        turn_starts = [n for n, state in enumerate(states) if state % 2 == 0]
        for start, end in zip(turn_starts, [*turn_starts[1:], len(states)]):
            first = observations[start]
            last = observations[end - 1]
            text = "\n".join(lines[first.number : last.end])[first.marker_length :]
            yield {"role": ROLES[states[start] // 2], "text": text.lstrip("\n")}

    turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
    return pa.array(
        [list(iter_turns(transcript)) for transcript in transcripts.to_pylist()],
        pa.list_(turn_type),
    )
