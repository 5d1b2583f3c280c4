"""Render conversations as training text with round-trip validation.

Every turn is rendered, parsed and compared with its source. Escaping becomes stricter until the two match,
so text that does not conflict with the template is left unchanged.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartsignal.sources.frames import as_struct

PART_CHARS = 1 << 20

_ROWS_PER_BATCH = 64
_RENDERED_SCHEMA = "conv_id long, turn long, role string, rendered string, escaped_from string, text_start long"
_FORMATTED_SCHEMA = "conv_id long, part long, is_last boolean, text string, loss_spans array<struct<start: long, end: long>>"
_SUMMARY_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class Template:
    """Chat template that formats a turn as ``start``, role, ``role_end``, text, ``end`` and ``separator``.

    A control string within a role or text is escaped by inserting ``escape`` after its first character, which also
    prevents a tokenizer from matching it as a special token.
    """

    start: str = "### "
    role_end: str = ": "
    end: str = "</turn>"
    separator: str = "\n"
    escape: str = "\\"

    def __post_init__(self):
        control_strings = (self.start, self.role_end, self.end)
        if len(self.escape) != 1 or any(
            len(control) < 2 or self.escape in control for control in control_strings
        ):
            raise ValueError(
                "control strings need two or more characters, none of them the one escape character"
            )


class TemplateCodec:
    """Renders and parses conversation turns using a chat template."""

    def __init__(self, template: Template):
        self.template = template
        markers = f"{re.escape(template.start)}|{re.escape(template.end)}"
        controls = f"{markers}|{re.escape(template.role_end)}"
        first_char = (
            f"[{re.escape(template.start[0] + template.role_end[0] + template.end[0])}]"
        )
        escaped = first_char + re.escape(template.escape)
        self._escaped = re.compile(f"({first_char}){re.escape(template.escape)}")
        # (role, text) patterns per escape level. The strictest escapes any character that could start a control string.
        self._levels = [
            [re.compile(f"(?s)(?={pattern}).") for pattern in level]
            for level in [
                (controls, markers),
                (f"{controls}|{escaped}", f"{markers}|{escaped}"),
                (first_char, first_char),
            ]
        ]

    def render(self, role: str, text: str) -> tuple[str, int]:
        """Return the turn rendered at the lowest escape level that round-trips, and the start offset of its text."""
        template = self.template
        for escaped_role, escaped_text in self._escalate(role, text):
            header = template.start + escaped_role + template.role_end
            rendered = header + escaped_text + template.end + template.separator
            if self.parse(rendered) == [(role, text)]:
                return rendered, len(header)
        raise ValueError(f"the control strings of {template} overlap each other")

    def parse(self, rendered: str) -> list[tuple[str, str]] | None:
        """Parse rendered turns into (role, text) pairs, or return None if the input is malformed."""
        template, turns, pos = self.template, [], 0
        while pos < len(rendered):
            end = rendered.find(template.end, pos + len(template.start))
            content = rendered[pos + len(template.start) : end]
            role, role_end, text = content.partition(template.role_end)
            has_delimiters = rendered.startswith(template.start, pos) and end >= 0
            pos = end + len(template.end)
            if (
                not (
                    has_delimiters
                    and role_end
                    and rendered.startswith(template.separator, pos)
                )
                or template.start in content
            ):
                return None
            turns.append((self.unescape(role), self.unescape(text)))
            pos += len(template.separator)
        return turns

    def unescape(self, content: str) -> str:
        return (
            self._escaped.sub(r"\1", content)
            if self.template.escape in content
            else content
        )

    def _escalate(self, *fields: str) -> Iterator[Iterable[str]]:
        yield fields
        for patterns in self._levels:
            yield [
                pattern.sub(lambda match: match[0] + self.template.escape, field)
                for pattern, field in zip(patterns, fields)
            ]


def format_conversations(
    turns_df: DataFrame,
    template: Template = Template(),
    loss_role: str = "assistant",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``is_last``, ``text`` and ``loss_spans``: the half-open code point ranges
    covering the texts of ``loss_role``. Conversations longer than ``part_chars`` are split into parts at turn
    boundaries, so no row or task has to hold one in full. Turns are rendered and validated before the shuffle.

    A null role or text is treated as empty. Turns are ordered by ``turn``, nulls last, then by role and text.
    Duplicate rows are kept as repeated turns, and rows with a null ``conv_id`` form a single conversation.
    """

    def render_turns(rows: Iterator[dict]) -> Iterator[dict]:
        codec = TemplateCodec(template)
        for row in rows:
            text = row.pop("text")
            rendered, start = codec.render(row["role"], text)
            is_escaped = rendered[start : len(rendered) - suffix_length] != text
            yield row | {
                "rendered": rendered,
                "escaped_from": text if is_escaped else None,
                "text_start": start,
            }

    def assemble_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            part = 0
            rendered_turns = []
            spans = []
            n_chars = 0
            for row in conv_rows:
                if n_chars >= part_chars:
                    yield dict(
                        conv_id=conv_id,
                        part=part,
                        is_last=False,
                        text="".join(rendered_turns),
                        loss_spans=spans,
                    )
                    part = part + 1
                    rendered_turns = []
                    spans = []
                    n_chars = 0
                if row["role"] == loss_role:
                    spans.append(
                        {
                            "start": n_chars + row["text_start"],
                            "end": n_chars + len(row["rendered"]) - suffix_length,
                        }
                    )
                rendered_turns.append(row["rendered"])
                n_chars += len(row["rendered"])
            yield dict(
                conv_id=conv_id,
                part=part,
                is_last=True,
                text="".join(rendered_turns),
                loss_spans=spans,
            )

    suffix_length = len(template.end + template.separator)
    id_columns = (F.col(name).cast("long") for name in ("conv_id", "turn"))
    rendered_df = _map_rows(
        turns_df.select(*id_columns, "role", "text").fillna("", ["role", "text"]),
        render_turns,
        _RENDERED_SCHEMA,
    )
    rendered_text = F.substring(
        "rendered",
        F.col("text_start") + 1,
        F.length("rendered") - F.col("text_start") - suffix_length,
    )
    sorted_df = rendered_df.repartition("conv_id").sortWithinPartitions(
        "conv_id",
        F.asc_nulls_last("turn"),
        "role",
        F.coalesce("escaped_from", rendered_text),
    )
    return _map_rows(
        sorted_df.drop("turn", "escaped_from"), assemble_parts, _FORMATTED_SCHEMA
    )


def audit_conversations(
    formatted_df: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse the output of :func:`format_conversations` and compute counts and checksums of the parsed content.

    Returns per conversation ``n_turns``, ``turns_sha256`` over each turn's newline-terminated role and text,
    ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask, and ``formatted_chars``.
    """

    def compute_summaries(rows: Iterator[dict]) -> Iterator[dict]:
        codec = TemplateCodec(template)
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
            for part in parts:
                text = part["text"]
                turns = codec.parse(text)
                if turns is None:
                    raise ValueError(
                        f"conversation {conv_id} does not follow {template}"
                    )
                loss_text = "".join(
                    codec.unescape(text[span["start"] : span["end"]])
                    for span in part["loss_spans"]
                )
                turns_hash.update(
                    "".join(
                        f"{role}\n{turn_text}\n" for role, turn_text in turns
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                counts["n_turns"] += len(turns)
                counts["loss_chars"] += len(loss_text)
                counts["formatted_chars"] += len(text)
            yield dict(
                counts,
                conv_id=conv_id,
                turns_sha256=turns_hash.hexdigest(),
                loss_sha256=loss_hash.hexdigest(),
            )

    # Only multipart conversations need a shuffle. Their parts are hashed incrementally.
    is_single_part = (F.col("part") == 0) & F.col("is_last")
    multipart_df = (
        formatted_df.where(~is_single_part)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return _map_rows(
        formatted_df.where(is_single_part), compute_summaries, _SUMMARY_SCHEMA
    ).union(_map_rows(multipart_df, compute_summaries, _SUMMARY_SCHEMA))


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through a generator, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(as_struct(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for output_rows in batched(
            func(row for batch in batches for row in batch.to_pylist()), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)
