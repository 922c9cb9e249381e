"""Chat training texts with a loss mask, for any template.

A template is a function from turns to text and is treated as a black box.
Rendering one more turn at a time shows which part of the output belongs to
the newest turn, and two probes show where in that part its text sits. A
template that changes what it wrote for earlier turns is detected, and gives no
spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

OPEN, CLOSE = "<|turn|>", "<|end|>"
#: Strings with a meaning to this template or to those of common chat models.
CONTROL = (OPEN, CLOSE, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
           "<|endoftext|>", "<|eot_id|>", "<|begin_of_text|>", "<|end_of_text|>", "<|start_header_id|>",
           "<|end_header_id|>", "<start_of_turn>", "<end_of_turn>")
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = re.compile(rf"([<\[])(?=\\*(?:{_REST}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_REST}))")


def escape(text: str) -> str:
    """A backslash after the first character of every control string, escaped ones included."""
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@lru_cache(maxsize=4096)
def marked_turn(turn: Turn) -> str:
    """One turn of :func:`marked_turns`; kept, as each longer prefix of a conversation asks for it again."""
    role, text = turn
    name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{OPEN}{name}\n{escape(text)}{CLOSE}\n"


def marked_turns(turns: list[Turn]) -> str:
    """The library's own template: a line with the role, the text, and an end mark for every turn."""
    return "".join(map(marked_turn, turns))


def read_marked_turns(formatted: str) -> Iterator[Turn]:
    """The turns that :func:`marked_turns` wrote."""
    for part in formatted.split(OPEN)[1:]:
        role, _, text = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        yield role, unescape(text[:-len(CLOSE) - 1])


def turn_spans(render: Template, turns: list[Turn]) -> tuple[str, list[tuple[int, int, int, int]] | None]:
    """(whole text, a (start, end, text start, text end) per turn in code points).

    The spans are None if a longer conversation changes the text of a shorter one.
    """
    before, spans = render([]), []
    for n, (role, _) in enumerate(turns):
        now = render(turns[:n + 1])
        one, other = (render([*turns[:n], (role, probe)]) for probe in "ab")
        if not all(x.startswith(before) for x in (now, one, other)):
            return render(turns), None
        start = next((i for i in range(len(before), len(one)) if one[i] != other[i:i + 1]), len(one))
        spans.append((len(before), len(now), start, max(start, len(now) - (len(one) - start - 1))))
        before = now
    return before, spans


SPANS_TYPE = ("struct<formatted: string, rewrites_history: boolean, "
              "spans: array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>>")


def format_chats(rows: DataFrame, render: Template = marked_turns) -> DataFrame:
    """(conv_id, formatted, rewrites_history, spans) of every conversation in ``rows``.

    Turns are ordered by ``turn`` with null last, then by role and text;
    repeated rows are repeated turns. A null role or text is empty. A
    conversation is rendered as one text, so it has to fit into a task.
    """
    @F.arrow_udf(SPANS_TYPE)
    def rendered(conversations: pa.Array) -> pa.Array:
        out = []
        for turns in conversations.to_pylist():
            turns = [(t["role"], t["text"]) for t in turns]
            text, spans = turn_spans(render, turns)
            named = None if spans is None else [
                dict(zip(("role", "start", "end", "text_start", "text_end"), (role, *span)))
                for (role, _), span in zip(turns, spans)]
            out.append({"formatted": text, "rewrites_history": spans is None, "spans": named})
        fields = [("role", pa.string()), *[(n, pa.int32()) for n in ("start", "end", "text_start", "text_end")]]
        return pa.array(out, pa.struct([("formatted", pa.string()), ("rewrites_history", pa.bool_()),
                                        ("spans", pa.list_(pa.struct(fields)))]))

    empty = lambda name: F.coalesce(name, F.lit("")).alias(name)
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", empty("role"), empty("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("chat", rendered("turns")).select("conv_id", "chat.*"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """What a reader of the formatted texts gets back: turns, and the assistant's text under the loss mask."""
    @F.arrow_udf("struct<n_turns: bigint, turns: string, loss: string>")
    def read(formatted: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, places in zip(formatted.to_pylist(), spans.to_pylist()):
            turns = list(read_marked_turns(text))
            loss = "".join(unescape(text[p["text_start"]:p["text_end"]]) for p in places if p["role"] == "assistant")
            out.append({"n_turns": len(turns), "turns": "".join(f"{r}\n{t}\n" for r, t in turns), "loss": loss})
        return pa.array(out, pa.struct([("n_turns", pa.int64()), ("turns", pa.string()), ("loss", pa.string())]))

    length = lambda text: F.length(text).cast("long")
    return (chats.withColumn("r", read("formatted", "spans"))
            .select("conv_id", "r.n_turns", F.sha2("r.turns", 256).alias("turns_sha256"),
                    length("r.loss").alias("loss_chars"), F.sha2("r.loss", 256).alias("loss_sha256"),
                    length("formatted").alias("formatted_chars")))
