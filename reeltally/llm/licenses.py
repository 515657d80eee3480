"""License detection using conditional compression.

The text around a license keyword forms a candidate block. Each block is compressed once without a dictionary and once
with each template as a raw Zstandard dictionary: the more of a template it contains, the better it compresses. The
templates with the highest compression gain are then aligned with the block word by word, and each match is reported
with an exact word-level diff. If a template covers only a license's opening, the text that follows is aligned with the
full license text.

Documents are scanned independently, so no shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.arrays import map_text_slices
from reeltally.llm.corpus import select_texts
from reeltally.llm.license_texts import TEMPLATES, FULL_TEXTS

LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|permission|redistribut|software|public\s+domain|commons|cc[\s-]+by|cc0"
WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
NEGATIONS = {"not", "no", "never"}
SENTENCE_END_PATTERN = re.compile(r"[.!?…。！？]|\n.*\n")
# Inserting, deleting or replacing one of these words indicates a different license, or just a mention of one.
DECISIVE_WORDS = NEGATIONS | {
    "non",
    "noncommercial",
    "nc",
    "nd",
    "sa",
    "lesser",
    "library",
    "affero",
    "under",
}
MIN_COMPRESSION_GAIN = 0.3
# Surrounding text shifts the compression gain by a few bytes, which is significant for a short notice.
NOISE_BYTES = 8
MAX_DIFFERENCE = 0.12
# Templates up to this many words are little more than a license name, so they must match exactly.
VERBATIM_WORDS = 10
# This many consecutive matching words extend a license match, regardless of the size of the preceding gap.
ANCHOR_WORDS = 8
COMPRESSION_LEVEL = 6

FINDINGS_TYPE = (
    "array<struct<license: string, start: bigint, end: bigint, saved_bytes: bigint,"
    " differences: array<struct<expected: string, found: string>>>>"
)
ARROW_FINDING_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int64(),
    }
    | {
        "differences": pa.list_(
            pa.struct({"expected": pa.string(), "found": pa.string()})
        )
    }
)


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    differences: list[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    cues: str = LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Return ``(doc_id, licenses, findings)`` per row; both arrays are empty for null, empty or unlicensed text.

    ``templates`` holds ``(license name, template text)`` pairs, and each text must contain a match for the ``cues``
    regex. A finding is ``(license, start, end, saved_bytes, differences)``, with end-exclusive code point offsets.
    Matching ignores case, punctuation and line breaks. Overlapping findings are resolved by word match score, then
    compression gain, then template order. ``licenses`` holds the sorted, distinct license names.

    If a template is the opening of an entry in ``FULL_TEXTS`` and the document continues with that text, the finding
    extends to the end of the match, spanning any embedded notices. Differences are then computed against the full
    text, including any missing ending. A standalone title or opening is compared with its template only.
    """
    templates = tuple(templates)
    if not templates or not all(
        re.search(cues, template_text) for _, template_text in templates
    ):
        raise ValueError("There must be templates, and each must contain a cue.")

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, cues)
        ).to_pylist():
            findings[row] = _get_scanner(templates, cues).scan(texts[row].as_py())
        return pa.array(findings, pa.list_(ARROW_FINDING_TYPE))

    scanned = select_texts(docs).select(
        "doc_id",
        map_text_slices(scan_batch, FINDINGS_TYPE, F.col("text")).alias("findings"),
    )
    return scanned.select(
        "doc_id",
        F.sort_array(F.array_distinct("findings.license")).alias("licenses"),
        "findings",
    )


class _Template:
    def __init__(
        self,
        name: str,
        template_text: str,
        baseline_compressor: zstandard.ZstdCompressor,
    ):
        self.name = name
        self.words = [
            _normalize_word(word) for word in WORD_PATTERN.findall(template_text)
        ]
        self.whole = [
            _normalize_word(word)
            for word in WORD_PATTERN.findall(FULL_TEXTS.get(template_text, ""))
        ]
        self.allowed = (
            int(MAX_DIFFERENCE * len(self.words))
            if len(self.words) > VERBATIM_WORDS
            else 0
        )
        content = _encode_words(self.words)
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self.compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dict_data=dictionary
        )
        exact_match_gain = len(baseline_compressor.compress(content)) - len(
            self.compressor.compress(content)
        )
        self.least_saving = MIN_COMPRESSION_GAIN * exact_match_gain - NOISE_BYTES

    def occurrences(
        self, words: list[str]
    ) -> Iterator[tuple[int, int, int, list[tuple[str, str]]]]:
        """Yield ``(score, start, end, differences)`` for each fuzzy match of the template, using word offsets."""
        unique_words = set(words)
        if sum(word not in unique_words for word in self.words) > self.allowed:
            return
        matcher = SequenceMatcher(None, self.words, words, autojunk=False)
        min_seed_size = (len(self.words) - self.allowed) / (self.allowed + 1)
        pending_ranges = [(0, len(words))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            seed = matcher.find_longest_match(blo=low, bhi=high)
            if seed.size < min_seed_size:
                continue
            pending_ranges += [(low, seed.b), (seed.b + seed.size, high)]
            window_start = max(seed.b - seed.a - self.allowed, 0)
            if alignment := self._compare(
                words[window_start : seed.b - seed.a + len(self.words) + self.allowed]
            ):
                score, start, end, differences = alignment
                yield score, window_start + start, window_start + end, differences

    def _compare(
        self, words: list[str]
    ) -> tuple[int, int, int, list[tuple[str, str]]] | None:
        opcodes = SequenceMatcher(None, self.words, words, autojunk=False).get_opcodes()
        equal_opcodes = [opcode for opcode in opcodes if opcode[0] == "equal"]
        start = equal_opcodes[0][3]
        end = equal_opcodes[-1][4]
        changes = [
            (self.words[a:b], words[max(c, start) : min(d, end)])
            for tag, a, b, c, d in opcodes
            if tag != "equal"
        ]
        changes = [
            (expected, found) for expected, found in changes if expected or found
        ]
        edit_cost = sum(max(len(expected), len(found)) for expected, found in changes)
        version_mismatch = any(
            tag != "equal" and self._names_version(a, b) for tag, a, b, _, _ in opcodes
        )
        if (
            edit_cost > self.allowed
            or version_mismatch
            or any(DECISIVE_WORDS.intersection(a + b) for a, b in changes)
        ):
            return None
        return (
            len(self.words) - 2 * edit_cost,
            start,
            end,
            [(" ".join(a), " ".join(b)) for a, b in changes],
        )

    def continued(self, finding: Finding, text: str, limit: int) -> Finding:
        """Extend the finding against the full license text if the document continues with it before ``limit``."""
        matches = list(WORD_PATTERN.finditer(text, finding.start, limit))
        words = [_normalize_word(match[0]) for match in matches]
        opening_lengths = len(self.words), sum(
            match.end() <= finding.end for match in matches
        )
        # A license may quote its own title, so align the opening and the body separately.
        body_matcher = SequenceMatcher(
            None,
            self.whole[opening_lengths[0] :],
            words[opening_lengths[1] :],
            autojunk=False,
        )
        blocks, num_accepted, match_ends = (
            body_matcher.get_matching_blocks()[:-1],
            0,
            (0, 0),
        )
        for count, (a, b, size) in enumerate(blocks, 1):
            gap_size = max(a - match_ends[0], b - match_ends[1])
            if size >= ANCHOR_WORDS or (
                (num_accepted or size > 2) and gap_size <= 2 * size
            ):
                num_accepted, match_ends = count, (a + size, b + size)
        if not num_accepted:
            return finding
        matching_blocks = SequenceMatcher(
            None, self.words, words[: opening_lengths[1]], autojunk=False
        ).get_matching_blocks()[:-1]
        matching_blocks += [
            (opening_lengths[0] + a, opening_lengths[1] + b, size)
            for a, b, size in blocks[:num_accepted]
        ]
        gaps = pairwise([(0, 0, 0), *matching_blocks])
        changes = [
            (self.whole[a + size : c], words[b + size : d])
            for (a, b, size), (c, d, _) in gaps
        ]
        differences = [
            (" ".join(expected), " ".join(found))
            for expected, found in changes
            if expected or found
        ]
        return finding._replace(
            end=matches[opening_lengths[1] + match_ends[1] - 1].end(),
            differences=differences,
        )

    def may_hold(self, other: "_Template") -> bool:
        return other.name == self.name and 2 * len(other.whole) < len(self.whole)

    def _names_version(self, start: int, end: int) -> bool:
        return any(
            self.words[i - 1] in ("version", "v") and self.words[i][0].isdigit()
            for i in range(start, end)
        )


class _LicenseScanner:
    def __init__(self, templates: tuple[tuple[str, str], ...], cues: str):
        self.cues = re.compile(cues)
        self.plain = zstandard.ZstdCompressor(COMPRESSION_LEVEL)
        self.templates = [
            _Template(name, template_text, self.plain)
            for name, template_text in templates
        ]
        # Both sizes include padding for comment markers and indentation.
        self.margin = 40 + 2 * max(
            len(segment)
            for _, template_text in templates
            for segment in self.cues.split(template_text)
        )
        self.longest = 40 + 2 * max(
            len(template_text) for _, template_text in templates
        )

    def scan(self, text: str) -> list[Finding]:
        confirmed = [
            match
            for start, end in self._blocks(text)
            for match in self._confirmed(text, start, end)
        ]
        covered = bytearray(len(text))
        notices = []
        openings = []
        for _, finding, template in sorted(confirmed, key=lambda match: -match[0]):
            if covered.find(1, finding.start, finding.end) < 0:
                covered[finding.start : finding.end] = b"\x01" * (
                    finding.end - finding.start
                )
                (openings if template.whole else notices).append((finding, template))
        findings = [finding for finding, _ in notices]
        openings.sort(key=lambda opening: opening[0].start)
        for i, (finding, template) in enumerate(openings):
            # A license ends where the next one starts, but a long license may embed its own short notice.
            later_openings = (openings[j] for j in range(i + 1, len(openings)))
            starts = (
                other_finding.start
                for other_finding, other_template in later_openings
                if not template.may_hold(other_template)
            )
            findings.append(template.continued(finding, text, next(starts, len(text))))
        return sorted(findings, key=lambda finding: finding.start)

    def _blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield candidate spans around keywords, splitting long ones into blocks that overlap by a full template."""
        spans = []
        for keyword_match in self.cues.finditer(text):
            start = max(keyword_match.start() - self.margin, 0)
            if spans and start <= spans[-1][1]:
                start = spans.pop()[0]
            spans.append((start, min(keyword_match.end() + self.margin, len(text))))
        for start, end in spans:
            for block_start in range(
                start, max(end - self.longest, start + 1), self.longest
            ):
                yield block_start, min(block_start + 2 * self.longest, end)

    def _confirmed(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[int, Finding, _Template]]:
        matches = list(WORD_PATTERN.finditer(text, start, end))
        # Drop words at block boundaries, since they may be truncated.
        matches = matches[start > 0 : len(matches) - (end < len(text))]
        words = [_normalize_word(match[0]) for match in matches]
        for saved_bytes, template in self._winners(_encode_words(words)):
            for score, word_start, word_end, differences in template.occurrences(words):
                if not _is_negated(
                    text, matches[max(word_start - 2, 0) : word_start + 1]
                ):
                    span = matches[word_start].start(), matches[word_end - 1].end()
                    yield score, Finding(
                        template.name, *span, saved_bytes, differences
                    ), template

    def _winners(self, block: bytes) -> list[tuple[int, _Template]]:
        """Return ``(saved_bytes, template)`` for templates that meet their minimum compression gain, highest first."""
        baseline_size = len(self.plain.compress(block))
        gains = [
            (baseline_size - len(template.compressor.compress(block)), template)
            for template in self.templates
        ]
        candidates = [
            (saved_bytes, template)
            for saved_bytes, template in gains
            if saved_bytes >= template.least_saving
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])


@lru_cache(maxsize=1)
def _get_scanner(templates: tuple[tuple[str, str], ...], cues: str) -> _LicenseScanner:
    """Return a cached scanner so each worker builds the compression dictionaries only once."""
    return _LicenseScanner(templates, cues)


def _is_negated(text: str, word_matches: list[re.Match]) -> bool:
    """Return whether a negation precedes the last of ``word_matches`` within the same sentence.

    A single newline may just be line wrapping, so it only ends a sentence when followed by a capitalized word.
    """
    for word, next_word in reversed(list(pairwise(word_matches))):
        separator = text[word.end() : next_word.start()]
        if SENTENCE_END_PATTERN.search(separator) or (
            "\n" in separator and next_word[0].istitle()
        ):
            return False
        if _normalize_word(word[0]) in NEGATIONS:
            return True
    return False


def _normalize_word(word: str) -> str:
    return word.lower().replace("licenc", "licens").removesuffix(".0")


def _encode_words(words: list[str]) -> bytes:
    # Pad the input because the compressor does not search for matches in the final bytes.
    return f" {' '.join(words)} ".encode() + bytes(range(8))
