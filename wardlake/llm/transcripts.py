"""Parse raw chat transcripts into turns using a hidden Markov model over their lines.

A line's hidden state is its speaker's role and whether it starts or continues a turn. The
observations are candidate speaker markers, such as ``User:``, ``[bot]`` or ``### Q``, and the
line's length and context. Viterbi decoding can therefore infer the role of a turn whose marker is
missing or unknown, and ignore false markers such as a ``Note:`` inside an answer.

Spark SQL computes the features, counts them over all labelled transcripts and renders the turns.
Only the decoding runs in Python.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    arrow_udf,
    col,
    explode,
    flatten,
    floor,
    format_string,
    get,
    inline,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_extract,
    regexp_replace,
    right,
    split,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from wardlake.llm.arrays import sizes_to_offsets, lookup_indices, to_lists, to_structs
from wardlake.llm.chains import viterbi
from wardlake.llm.expressions import let
from wardlake.llm.tasks import distribute_library, text_or_empty

# Patterns for a speaker name and the marker styles around it, with an optional timestamp prefix.
_SPEAKER_PATTERN = r"\p{L}[\p{L}\p{N}_.-]{0,23}(?: [\p{L}\p{N}]{1,16})?"
_MARKER_STYLES = (
    rf"<\|im_start\|>{_SPEAKER_PATTERN}",
    rf"<\|?{_SPEAKER_PATTERN}\|?>",
    rf"\[{_SPEAKER_PATTERN}\]:?",
    rf"\*\*{_SPEAKER_PATTERN}(?::\*\*|\*\*:)",
    rf"#{{1,4}} {_SPEAKER_PATTERN}(?::|$)",
    rf"{_SPEAKER_PATTERN}:(?= |$)",
)
_MARKER_PATTERN = rf"^(?:\[[\d:]+\] )?(?:{'|'.join(_MARKER_STYLES)}) ?"

# Speaker names are hashed into buckets to bound the model size regardless of their cardinality.
_NUM_NAME_BUCKETS = 1 << 16
_NUM_FEATURES = 4
_SMOOTHING = 0.05

MAX_ROLES = 32
UNKNOWN_ROLE = "unknown"

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class TranscriptModel:
    """Hidden Markov model parameters, stored as log probabilities.

    Role i has two states: 2i for a line that continues a turn, and 2i + 1 for one that starts it.
    ``emissions`` has one row per known observation, and a final row of zeros for unseen ones.
    """

    roles: tuple[str, ...]
    observations: np.ndarray
    emissions: np.ndarray
    initial: np.ndarray
    transitions: np.ndarray

    def turns(self, transcript: Column | str) -> Column:
        """Parse the transcript into turns, as structs of ``role`` and ``text``.

        The marker and surrounding whitespace are stripped from each turn's text. A blank line
        never starts a turn, so a null or blank transcript has no turns.
        """

        def decode(lines: pa.Array) -> pa.Array:
            return self._decode(lines)

        distribute_library()
        return arrow_udf(decode, _TURNS_SCHEMA)(
            _extract_line_features(_split_lines(transcript))
        )

    def _decode(self, transcripts: pa.Array) -> pa.Array:
        lines = transcripts.flatten()
        offsets = sizes_to_offsets(transcripts.value_lengths().to_numpy())
        observations = (
            lines.field("observations").flatten().to_numpy().reshape(-1, _NUM_FEATURES)
        )
        scores = sum(
            self.emissions[column]
            for column in lookup_indices(observations, self.observations).T
        )
        is_blank = (
            pc.binary_length(pc.ascii_trim_whitespace(lines.field("line"))).to_numpy()
            == 0
        )
        scores[is_blank, 1::2] = -math.inf
        role_ids, is_turn_start = np.divmod(
            viterbi(scores, self.initial, self.transitions, offsets), 2
        )

        content = pc.if_else(
            is_turn_start == 1, lines.field("unmarked"), lines.field("line")
        )
        turn_starts = np.flatnonzero(is_turn_start)
        texts = pc.binary_join(
            to_lists(content, np.append(turn_starts, len(content))), "\n"
        )
        roles = pa.array(self.roles).take(role_ids[turn_starts])
        turns = to_structs(role=roles, text=pc.utf8_trim_whitespace(texts))
        return to_lists(turns, np.searchsorted(turn_starts, offsets))


def train_transcripts(examples: DataFrame) -> TranscriptModel:
    """Estimate the model from all ``examples``.

    An example is a transcript split into ``segments``, each with a ``role`` and its raw ``text``,
    including the marker. Joining the texts with newlines gives the transcript. Segments with a
    null role are ignored. If there are no roles, the model parses each transcript as a single
    ``unknown`` turn.
    """
    lines_df = _labelled_lines(examples).filter(col("state.role").isNotNull())
    role_rows = lines_df.select("state.role").distinct().take(MAX_ROLES + 1)
    if len(role_rows) > MAX_ROLES:
        raise ValueError(f"transcripts may have at most {MAX_ROLES} different roles")
    roles = tuple(sorted(role for (role,) in role_rows)) or (UNKNOWN_ROLE,)
    num_states = 2 * len(roles)

    def encode_state(state_col: str) -> Column:
        role_id = array_position(lit(list(roles)), col(f"{state_col}.role")) - 1
        return 2 * role_id + col(f"{state_col}.opens").cast("long")

    # Encode the previous state as a negative event, to count transitions along with observations.
    previous_state = when(col("previous").isNull(), num_states).otherwise(
        encode_state("previous")
    )
    events = array_append("observations", (-1 - previous_state).cast("int"))
    event_counts = (
        lines_df.select(
            encode_state("state").alias("state"), explode(events).alias("event")
        )
        .dropna()
        .groupBy("event", "state")
        .count()
        .toArrow()
    )
    event, state, count = (column.to_numpy() for column in event_counts.columns)
    is_transition = event < 0
    transition_counts = np.zeros((num_states + 1, num_states))
    transition_counts[-1 - event[is_transition], state[is_transition]] = count[
        is_transition
    ]
    observations, rows = np.unique(event[~is_transition], return_inverse=True)
    emission_counts = np.zeros((len(observations), num_states))
    emission_counts[rows, state[~is_transition]] = count[~is_transition]

    transitions = _estimate_transitions(transition_counts)
    emissions = _estimate_emissions(emission_counts, observations % _NUM_FEATURES)
    return TranscriptModel(
        roles, observations, emissions, transitions[-1], transitions[:-1]
    )


def render_turns(turns: Column | str) -> Column:
    """Render turns as ChatML, sanitizing any ChatML control tokens in their text."""

    def render_turn(turn: Column) -> Column:
        text = regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return array_join(transform(turns, render_turn), "")


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add the ``turns`` parsed from each row's ``text`` and their canonical ``chat`` rendering.

    Existing columns with these two names are overwritten; all others are preserved.
    """
    parsed_df = transcripts.withColumn("turns", model.turns("text"))
    return parsed_df.withColumn("chat", render_turns("turns"))


def _split_lines(text: Column | str) -> Column:
    """Split text into lines, skipping leading blank lines."""
    lines = split(regexp_replace(text_or_empty(text), r"\A\s+", ""), r"\r?\n")
    return F.filter(lines, lambda line, i: (i > 0) | (line != ""))


def _extract_line_features(lines: Column) -> Column:
    """Return each ``line`` with its ``unmarked`` text and ``observations``, one per feature."""

    def add_context(line: Column, previous: Column) -> Column:
        marker = regexp_extract(line, _MARKER_PATTERN, 0)
        return struct(
            line.alias("line"), previous.alias("previous"), marker.alias("marker")
        )

    def extract_features(context: Column) -> Column:
        line, marker = context["line"], context["marker"]
        name = lower(regexp_replace(marker, r"<\|im_start\|>|\P{L}", ""))
        content_length = length(line) - length(marker)
        features = (
            marker != "",
            when(marker != "", pmod(F.hash(name), lit(_NUM_NAME_BUCKETS))).otherwise(
                _NUM_NAME_BUCKETS
            ),
            when(content_length > 0, floor(log2(content_length)) + 1).otherwise(0),
            trim(context["previous"]) == "",
        )
        observations = [
            value.cast("int") * _NUM_FEATURES + i for i, value in enumerate(features)
        ]
        return struct(
            line.alias("line"),
            right(line, content_length).alias("unmarked"),
            array(*observations).alias("observations"),
        )

    contexts = zip_with(lines, array_prepend(lines, ""), add_context)
    return transform(
        F.filter(contexts, lambda context: context["line"].isNotNull()),
        extract_features,
    )


def _labelled_lines(examples: DataFrame) -> DataFrame:
    """Return one row per line, with its ``state``, ``previous`` state and ``observations``."""

    def label_segment(segment: Column) -> Column:
        def label_line(line: Column, i: Column) -> Column:
            state = struct(segment["role"].alias("role"), (i == 0).alias("opens"))
            return struct(line.alias("line"), state.alias("state"))

        return transform(split(text_or_empty(segment["text"]), r"\r?\n"), label_line)

    def build_training_rows(lines: Column) -> Column:
        return transform(
            _extract_line_features(lines["line"]),
            lambda features, i: struct(
                lines[i]["state"].alias("state"),
                get(lines, i - 1)["state"].alias("previous"),
                features["observations"].alias("observations"),
            ),
        )

    return examples.select(
        inline(let(flatten(transform("segments", label_segment)), build_training_rows))
    )


def _estimate_transitions(counts: np.ndarray) -> np.ndarray:
    """Estimate smoothed transition log probabilities. The last row is the initial distribution.

    A line either continues the current role's turn or starts a new turn for any role.
    """
    source, target = np.indices(counts.shape)
    is_continuation = (target % 2 == 0) & (source // 2 == target // 2)
    smoothed = np.where(
        is_continuation, counts + 1, np.where(target % 2 == 1, counts + _SMOOTHING, 0)
    )
    probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    return np.log(probs, out=np.full(probs.shape, -math.inf), where=probs > 0)


def _estimate_emissions(
    emission_counts: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Estimate emission log probabilities, smoothed towards each feature's marginal distribution."""
    emissions = np.zeros((len(emission_counts) + 1, emission_counts.shape[1]))
    for feature in np.unique(features):
        rows = np.flatnonzero(features == feature)
        counts = emission_counts[rows]
        smoothed = counts + counts.sum(axis=1, keepdims=True) / counts.sum()
        emissions[rows] = np.log(smoothed / smoothed.sum(axis=0))
    return emissions
