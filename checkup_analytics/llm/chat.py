"""Chat formatting: records of many layouts to one template with a loss mask.

Chat data comes as prompts, instructions or lists of messages under many
names. The field paths of a record that any mapping uses, nested ones
included, are hashed to a schema fingerprint, which selects the declarative
mapping that turns the record into canonical turns of a role and a text. The template then marks the
turns. Control strings inside roles and texts are escaped, so the formatted
text can be read back exactly, and only assistant texts carry loss.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
LOSS_ROLE = "assistant"


@dataclass(frozen=True)
class Mapping:
    """How records with certain fields give turns.

    fields: (role, path) in order of the turns, a path's missing or empty
    value giving none; the role after "@" is read from that path. Paths with
    [] go through a list. needed paths are in every such record, others may be.
    """

    name: str
    fields: tuple[tuple[str, str], ...]
    needed: tuple[str, ...]
    others: tuple[str, ...] = ()


MAPPINGS = (
    Mapping("turn", (("@role", "text"),), ("role", "text")),
    Mapping("messages", (("@messages[].role", "messages[].content"),), ("messages[].role", "messages[].content"), ("system",)),
    Mapping("conversations", (("system", "system"), ("@conversations[].from", "conversations[].value")), ("conversations[].from", "conversations[].value"), ("system",)),
    Mapping("prompt", (("system", "system"), ("user", "prompt"), ("assistant", "response")), ("prompt", "response"), ("system",)),
    Mapping("completion", (("user", "prompt"), ("assistant", "completion")), ("prompt", "completion")),
    Mapping("question", (("user", "question"), ("assistant", "answer")), ("question", "answer")),
    Mapping("instruction", (("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), ("instruction", "output"), ("input", "system")),
)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all fields in a parsed JSON value; [] stands for any list element."""
    if isinstance(value, dict) and value:
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def schema_fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _fingerprints(mapping: Mapping) -> Iterator[str]:
    for chosen in product((False, True), repeat=len(mapping.others)):
        yield schema_fingerprint({*mapping.needed, *(p for p, c in zip(mapping.others, chosen) if c)})


MAPPING_BY_FINGERPRINT = {f: m for m in MAPPINGS for f in _fingerprints(m)}
# Other fields, such as ids, names and tags, don't make another layout.
MAPPED_PATHS = {p for m in MAPPINGS for p in (*m.needed, *m.others)}


def layout_paths(value) -> set[str]:
    """The paths of a parsed record that mappings use. A field with parts in it, such as list content, is one field."""
    return {used for path in field_paths(value) for used in MAPPED_PATHS if path == used or path.startswith((f"{used}[]", f"{used}."))}


def _values(record, path: str) -> list:
    """The values at a path: one, or one for each list element."""
    head, _, rest = path.partition("[].")
    for key in head.split("."):
        record = record.get(key) if isinstance(record, dict) else None
    return [v for item in record or [] for v in _values(item, rest)] if rest else [record]


def canonical_turns(record: str | None) -> tuple[str | None, list[tuple[str, str]]]:
    """(mapping name, turns) of a JSON record; (None, []) for an unknown layout.

    In layouts with a role for each text, a NULL text or role is an empty one.
    In the others a NULL or empty field gives no turn.
    """
    try:
        parsed = json.loads(record or "null")
    except ValueError:
        parsed = None
    mapping = MAPPING_BY_FINGERPRINT.get(schema_fingerprint(layout_paths(parsed)))
    if not mapping:
        return None, []
    turns = []
    for role, path in mapping.fields:
        if role.startswith("@"):
            named = zip(_values(parsed, role[1:]), _values(parsed, path))
            turns += [(ROLES.get(r, r) if isinstance(r, str) else "", _as_text(t)) for r, t in named]
        else:
            turns += [(role, _as_text(t)) for t in _values(parsed, path) if t not in (None, "")]
    return mapping.name, turns


def _as_text(value) -> str:
    if value is None:
        return ""
    # Content as a list of parts: the texts follow each other, other parts have none.
    if isinstance(value, list) and all(isinstance(v, str) or isinstance(v, dict) and "type" in v for v in value):
        return "".join(v if isinstance(v, str) else v["text"] for v in value if isinstance(v, str) or isinstance(v.get("text"), str))
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


# A turn is START role \n text END; these and other templates' control strings are escaped.
START, END = "<|turn|>", "<|end|>\n"
CONTROL = re.compile(r"([<\[])(\\*)(?=\|[^|<>\s]*\|>|/?s>|/?INST\]|</?SYS>>)")
ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\|[^|<>\s]*\|>|/?s>|/?INST\]|</?SYS>>)")
TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """text with a backslash more in each control string, after its first letter."""
    return CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """(formatted turn, start and end of the part under the loss mask)."""
    head = f"{START}{escape(role.replace('%', '%25').replace(chr(10), '%0A'))}\n"
    body = escape(text)
    return f"{head}{body}{END}", len(head), len(head) + len(body) * (role == LOSS_ROLE)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of formatted turns."""
    return [(unescape(r).replace("%0A", "\n").replace("%25", "%"), unescape(t)) for r, t in TURN.findall(formatted)]


def format_records(records: DataFrame) -> DataFrame:
    """Format the JSON column ``record``; other columns stay.

    Adds layout (NULL if unknown), formatted and loss_spans, the parts of
    formatted that carry loss, in code points, end exclusive. Rows of a long
    conversation are formatted one by one: joined in order, their formatted
    texts are the conversation's. A record without turns gives an empty text.
    """
    rest = [c for c in records.columns if c not in ("record", "layout", "formatted", "loss_spans")]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts, texts, masks = [], [], []
            for record in batch["record"]:
                layout, turns = canonical_turns(record.as_py())
                text, mask = [], []
                at = 0
                for turn, start, end in (format_turn(*t) for t in turns):
                    if end > start:
                        mask.append({"start": at + start, "end": at + end})
                    text.append(turn)
                    at += len(turn)
                layouts.append(layout)
                texts.append("".join(text))
                masks.append(mask)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in rest), pa.array(layouts, pa.string()), pa.array(texts, pa.string()), pa.array(masks, spans)],
                [*rest, "layout", "formatted", "loss_spans"],
            )

    kept = records.select(*rest)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    added = ["layout string", "formatted string", "loss_spans array<struct<start: long, end: long>>"]
    return records.select(*rest, "record").mapInArrow(apply, ", ".join([*fields, *added]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up each in one row.

    formatted has conv_id, the columns of format_records and what orders a
    conversation's rows: turn, then formatted. Rows stream through in order,
    so a conversation of any length needs little memory. Columns: conv_id,
    n_turns, turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (of the text under the mask) and formatted_chars.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []

        def close() -> None:
            if current is not start:
                done.append((current, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*done) if done else [()] * len(names), types)]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, list(names))

        # No conversation's id, not even a missing one.
        current = start = object()
        for batch in batches:
            for conv_id, text, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
                if conv_id != current:
                    close()
                    current, n_turns, loss_chars, chars = conv_id, 0, 0, 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, said in read_turns(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in spans:
                    said = unescape(text[span["start"]:span["end"]])
                    loss.update(said.encode())
                    loss_chars += len(said)
                chars += len(text)
            yield flush()
        close()
        yield flush()

    rows = formatted.select("conv_id", "turn", "formatted", "loss_spans").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return rows.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
