"""Split a message into original text and candidate quotes, and extract passages from both.

A passage is an n-gram of normalised words. Every n-gram of a message's original text is extracted,
so a quote can be matched even after it has been rewrapped or trimmed. A line with a ``>`` marker
is only a candidate, since it could also be a prompt or a line of verse. It is confirmed as a quote
by matching its passages against earlier messages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

WINDOW_WORDS = 4

# Quotes with fewer words than this are probed with every n-gram; longer ones use a larger stride.
_DENSE_WORDS = 16

_QUOTE_MARKERS = re.compile(r" {0,3}(?:>(?!=)[ \t]*)+")
_CODE_FENCE = re.compile(r" {0,3}(?:```|~~~)")

# Matches the attribution line that introduces a quote in English, German, French or Spanish.
_ATTRIBUTION = re.compile(
    r"\b(?:wrote|writes|schrieb[^:]{0,80}|a écrit|escribió) ?:\s*\Z"
)

_SENTENCE_END = re.compile(r"[.!?]\s")
_WORD = re.compile(r"\w+")


class Mention(NamedTuple):
    """The passages of one ``>``-marked line or, at depth 0, of a message's original text.

    Attributes:
        depth: Quote nesting depth of the line.
        piece: Index of the line in the message's pieces.
        length: Length of the line's normalised text.
        n_probes: Number of probes. The line is a quote if more than ``n_probes / 2`` of its
            passages appear in earlier messages.
    """

    depth: int
    piece: int
    length: int
    n_probes: int
    passages: list[str]


class Message(NamedTuple):
    """A parsed message: newline-separated ``pieces``, plus its original and quoted passages.

    Each marked line forms one piece together with its surrounding blank lines. A line that follows
    an attribution such as "Kim wrote:" is known to be a quote, and its piece is None.
    """

    pieces: list[str | None]
    mentions: list[Mention]


@dataclass(eq=False, slots=True)
class _Line:
    raw: str
    depth: int
    content: str
    words: list[str]
    goes_with: _Line | None = None
    is_attributed: bool = False


def parse_message(text: str) -> Message:
    """Split a message on its ``>`` markers, ignoring markers inside fenced code blocks."""
    lines = list(_parse_lines(text))
    marked_lines = [line for line in lines if line.depth]
    if marked_lines:
        _attach_lines_to_quotes(lines)
    pieces = []
    piece_indices = {}
    own_passages = set()
    for quote_line, block in groupby(lines, lambda line: line.goes_with):
        block = list(block)
        if quote_line:
            piece_indices[quote_line] = len(pieces)
        else:
            own_passages.update(_extract_own_passages(block))
        is_known_quote = quote_line and quote_line.is_attributed
        pieces.append(None if is_known_quote else "\n".join(line.raw for line in block))
    mentions = [Mention(0, 0, 0, 0, list(own_passages))]
    for _, block in groupby(
        (line for line in marked_lines if line.words), lambda line: line.depth
    ):
        mentions += _extract_quote_probes(list(block), piece_indices)
    return Message(pieces, mentions)


def _parse_lines(text: str) -> Iterator[_Line]:
    in_code_block = False
    for raw in text.split("\n"):
        in_code_block ^= bool(_CODE_FENCE.match(raw))
        markers = None if in_code_block else _QUOTE_MARKERS.match(raw)
        depth, content = (
            (markers[0].count(">"), raw[markers.end() :]) if markers else (0, raw)
        )
        yield _Line(raw, depth, content, _words(content))


def _attach_lines_to_quotes(lines: list[_Line]) -> None:
    """Attach blank lines, bare markers and attributions to the adjacent marked line, in place."""
    content_lines = [
        line for line in lines if line.words or (line.raw.strip() and not line.depth)
    ]
    for line, next_line in pairwise(content_lines):
        if line.depth < next_line.depth and _ATTRIBUTION.search(line.content):
            line.words, line.goes_with = [], next_line
            next_line.is_attributed = not line.depth or line.is_attributed
    for line, next_line in pairwise(lines):
        next_line.is_attributed |= line.is_attributed and next_line.depth > 0
    for ordered_lines in (reversed(lines), lines):
        nearest_quote = None
        for line in ordered_lines:
            if line.depth and line.words:
                line.goes_with = line
            elif line.goes_with:
                line.goes_with = line.goes_with.goes_with
            elif line.depth or not line.content.strip():
                line.goes_with = nearest_quote
            nearest_quote = line.goes_with


def _extract_own_passages(block: list[_Line]) -> list[str]:
    """Return all n-grams of an unquoted block, plus sentences and lines shorter than an n-gram."""
    words = [word for line in block for word in line.words]
    ngrams = map(" ".join, zip(*(words[offset:] for offset in range(WINDOW_WORDS))))
    sentences = _split_sentences(" ".join(line.content for line in block))
    return [
        *ngrams,
        *_short_passages([words, *sentences, *(line.words for line in block)]),
    ]


def _extract_quote_probes(
    block: list[_Line], piece_indices: dict[_Line, int]
) -> Iterator[Mention]:
    """Yield the probe passages covering each line in a block of lines at the same quote depth."""
    words = [word for line in block for word in line.words]
    end = 0
    stride = min(WINDOW_WORDS, 1 + len(words) // _DENSE_WORDS)
    for line in block:
        start, end = end, end + len(line.words)
        last_start = end - WINDOW_WORDS
        if last_start >= start:
            starts = [*range(start, last_start, stride), last_start]
            passages, n_probes = [], len(starts)
        else:
            # One match is enough: the whole short line, or an n-gram spanning an adjacent line.
            starts = range(
                max(last_start, 0), min(start, len(words) - WINDOW_WORDS) + 1
            )
            passages = _short_passages(
                [words, line.words, *_split_sentences(line.content)]
            )
            n_probes = 1
        passages += [" ".join(words[i : i + WINDOW_WORDS]) for i in starts]
        yield Mention(
            line.depth,
            piece_indices[line],
            len(" ".join(line.words)),
            n_probes,
            passages,
        )


def _words(text: str) -> list[str]:
    return _WORD.findall(text.casefold())


def _split_sentences(text: str) -> Iterator[list[str]]:
    return map(_words, _SENTENCE_END.split(text))


def _short_passages(word_lists: list[list[str]]) -> list[str]:
    return list(
        {" ".join(words) for words in word_lists if 0 < len(words) < WINDOW_WORDS}
    )
