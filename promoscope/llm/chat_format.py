"""Chat conversations as training text with a loss mask.

A message's content is a list of typed parts. A visitor flattens them in order: texts are
escaped, and images, audio and documents become numbered placeholders, recorded with their
references and the number of tokens that each will expand to. Every message is formatted
on its own row, so a conversation of any length needs no large group; its messages read in
order of ``turn`` are the formatted conversation.

A message looks like ``<|turn|>role<newline>content<|end|><newline>``. Inside roles and
texts a backslash is doubled and ``<|`` becomes ``<\\|``, so control strings never occur
there and the text is restored exactly.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
MESSAGE = re.compile(r"<\|turn\|>(.*?)\n(.*?)<\|end\|>\n", re.S)
PLACEHOLDER = re.compile(r"<\|(?:image|audio|document):\d+\|>")
FORMATTED = ("formatted string, loss_start long, loss_end long, "
             "attachments array<struct<kind:string,uri:string,tokens:long>>, expanded_tokens long")
ADDED = ["formatted", "loss_start", "loss_end", "attachments", "expanded_tokens"]


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


class PartVisitor:
    """Flattens typed parts into one string and notes the attachments on the way.

    ``patch``, ``audio_rate`` and ``page_tokens`` say how many tokens an attachment takes:
    one for each square of ``patch`` pixels, ``audio_rate`` a second, ``page_tokens`` a page.
    """

    def __init__(self, patch: int = 28, audio_rate: float = 12.5, page_tokens: int = 768):
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens

    def flatten(self, parts) -> tuple[str, list[tuple[str, str, int]]]:
        self.attachments: list[tuple[str, str, int]] = []
        out = [getattr(self, f"visit_{p['type']}", self.visit_unknown)(p) for p in parts if p is not None]
        return "".join(out), self.attachments

    def visit_text(self, part) -> str:
        return escape(part["text"] or "")

    def visit_image(self, part) -> str:
        across, down = (math.ceil(_number(part[side]) / self.patch) for side in ("width", "height"))
        return self._attach("image", part, max(1, across * down))

    def visit_audio(self, part) -> str:
        return self._attach("audio", part, max(1, math.ceil(_number(part["seconds"]) * self.audio_rate)))

    def visit_document(self, part) -> str:
        return self._attach("document", part, max(1, int(_number(part["pages"]))) * self.page_tokens)

    def visit_unknown(self, part) -> str:
        raise ValueError(f"unknown content part: {part['type']!r}")

    def _attach(self, kind: str, part, tokens: int) -> str:
        self.attachments.append((kind, part["uri"], tokens))
        return f"<|{kind}:{len(self.attachments) - 1}|>"


def _number(value) -> float:
    return 0.0 if value is None or value != value else float(value)


def format_messages(messages: DataFrame, trained_role: str = "assistant", **tokens) -> DataFrame:
    """``messages`` (role, parts) with each message's text, loss span, attachments and their tokens.

    ``formatted`` is the message; the loss covers its characters from ``loss_start`` to before
    ``loss_end``, the content of ``trained_role`` and nothing of other roles. Null parts and
    null texts are empty; a null role is an empty one. A part of unknown type is an error.
    """

    @F.pandas_udf(FORMATTED)
    def run(roles: pd.Series, contents: pd.Series) -> pd.DataFrame:
        visitor, rows = PartVisitor(**tokens), []
        for role, parts in zip(roles, contents, strict=True):
            content, attachments = visitor.flatten(parts if parts is not None else [])
            role = role or ""
            head = TURN + escape(role).replace("\n", "\\n") + "\n"
            start, end = (len(head), len(head) + len(content)) if role == trained_role else (0, 0)
            rows.append((head + content + END + "\n", start, end,
                         [{"kind": k, "uri": u, "tokens": t} for k, u, t in attachments], sum(t for _, _, t in attachments)))
        return pd.DataFrame(rows, columns=ADDED)

    kept = [c for c in messages.columns if c not in (*ADDED, "parts")]
    return messages.withColumn("_out", run("role", "parts")).select(*kept, "_out.*")


def text_parts(text_column: str = "text"):
    """A message's text as its only content part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text_column).alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in
        (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What each conversation holds, read back from its formatted messages.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_chars`` and
    ``loss_sha256`` cover all text under the loss mask. Messages stream through in order and
    only running digests are kept, so a conversation may be of any length.
    """
    columns = ["nameless", "conv_id", "turn", "formatted", "loss_start", "loss_end"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None

        def row() -> pd.DataFrame:
            turns, count, loss, loss_chars, chars = state
            return pd.DataFrame({"conv_id": pd.array([None if now[0] else now[1]], "Int64"), "n_turns": [count], "turns_sha256": [turns.hexdigest()],
                                 "loss_chars": [loss_chars], "loss_sha256": [loss.hexdigest()], "formatted_chars": [chars]})

        for batch in batches:
            done = []
            for *key, text, start, end in zip(*(batch[c] for c in columns if c != "turn"), strict=True):
                if key != now:
                    if state:
                        done.append(row())
                    now, state = key, [hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                role, content = MESSAGE.fullmatch(text).groups()
                state[0].update(f"{unescape(role)}\n{unescape(PLACEHOLDER.sub('', content))}\n".encode("utf-8", "replace"))
                trained = unescape(PLACEHOLDER.sub("", text[start:end]))
                state[2].update(trained.encode("utf-8", "replace"))
                state[1] += 1
                state[3] += len(trained)
                state[4] += len(text)
            if done:
                yield pd.concat(done)
        if state:
            yield row()

    named = formatted.withColumn("nameless", F.col("conv_id").isNull()).withColumn("conv_id", F.coalesce("conv_id", F.lit(0)))
    ordered = named.select(*columns).repartition("nameless", "conv_id").sortWithinPartitions(*columns)
    return ordered.mapInPandas(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
