"""Generate training examples for the PII tagger.

Labelled text contains few spans, nearly all in standard formats, so it is augmented with synthetic spans and hard
negatives (look-alikes that are not PII). Their formats are composed at random from template fragments, so that the
network learns the components instead of memorizing fixed layouts. No generated value is taken from a real person.
"""

import random
import re
import string
from collections.abc import Sequence
from itertools import cycle

import numpy as np

from tillbook.llm.pii_rules import PII_KINDS, Span, luhn_remainder

OUTSIDE_TAG = 0
NUM_TAGS = 1 + 2 * len(PII_KINDS)

# Template fragments. Placeholders: # is a digit, $ a hexadecimal digit, ^ a number up to 255 and ~ a word.
_PLACEHOLDER_VALUES = {
    "#": string.digits,
    "$": "0123456789abcdef",
    "^": [*range(256), *list(range(12)) * 10],
}
_BRACKETS = ("[]", "[]", "()", "()", "{}", "<>", "__", "--")
_AFFIXES = (
    *[("", "")] * 8,
    ("", "."),
    ("", "."),
    ("", ","),
    ("", ";"),
    ("", "!"),
    '""',
    "<>",
    "()",
)
_LOCAL_PARTS = (
    "~",
    "~",
    "~.~",
    "~.~",
    "~.##",
    "~_~",
    "~-~",
    "~##",
    "~####",
    "~+~",
    "~.~.~",
)
_DOMAINS = ("~", "~", "~", "~-~", "~#.~", "~.~")
_TOP_LEVEL_DOMAINS = ("com", "com", "org", "net", "edu", "co.uk", "de", "fr", "~")
_NON_ASCII_ALPHABETS = ("aeinorstéèäöüñçß", "абвгдеиклмнорст", "山田中国文字本")
_COUNTRY_CODES = ("+#", "+##", "+##", "+###", "00##", "(+##)", "+## (0)")
_INTERNATIONAL_GROUPS = (
    "334",
    "244",
    "144",
    "12222",
    "333",
    "3222",
    "27",
    "37",
    "46",
    "55",
    "234",
    "3322",
)
_NATIONAL_GROUPS = ("344", "22222", "56", "434", "38", "47", "433", "3322")
_CARD_GROUPS = ("4444", "4444", "4444", "465", "464", "44443")
_PHONE_CUES = ("tel", "phone", "call", "mobile", "cell", "fax", "text", "dial")
_NON_PHONE_CUES = ("id", "order", "no.", "invoice", "ref", "time", "serial", "isbn")
_HARD_NEGATIVES = (
    *(
        "#",
        "##",
        "###",
        "#####",
        "######",
        "########",
        "19##",
        "19##-20##",
        "(20##)",
        "19##, 19## and 20##",
    ),
    *(
        "#,###.##",
        "##.###,##",
        "### ### ###",
        "#,###,###,###",
        "#.########",
        "##.####, -##.####",
        "##%",
        "[##]",
    ),
    *(
        "20##-0#-1#",
        "20##-0#-2# 1#:0#",
        "1#.0#.20##",
        "0#/1#/20##",
        "1#:3#:0#",
        "###-###",
        "#####-####",
        "# # # # #",
    ),
    *(
        "v#.##.#",
        "#.#.#",
        "##.#.#####",
        "978-#-###-#####-#",
        "$" * 32,
        "$$$$$$$$-$$$$-$$$$-$$$$-$$$$$$$$$$$$",
    ),
    *(
        "www.~.com",
        "https://~.org/~/####",
        "~.~",
        "~_~.~",
        "~::~",
        "@~",
        "~ @ #.##",
        "(~)",
        "[~]",
        "{~}",
        "~(~)",
    ),
    *(
        "~ at ~",
        "~ at ~ ~",
        "~ at ~. ~",
        "~ at ~.com",
        "~ ~ dot ~",
        "~-~",
        "~!! ~ | ~***",
        "~&&& ~%%% ~.&&&",
    ),
)


def begin_tag(kind: str) -> int:
    """Return the BIO begin tag for a PII kind. The matching inside tag is this value plus one."""
    return 1 + 2 * PII_KINDS.index(kind)


def spans_to_tags(length: int, spans: Sequence[Span]) -> np.ndarray:
    """Encode spans as one BIO tag per character. If spans overlap, the first takes precedence."""
    tags = np.full(length, OUTSIDE_TAG, np.uint8)
    for kind, start, end in spans:
        if 0 <= start < end <= length and not tags[start:end].any():
            tags[start], tags[start + 1 : end] = begin_tag(kind), begin_tag(kind) + 1
    return tags


class ExampleGenerator:
    """Generate unlimited tagged windows from full labelled texts, using random words as context if there are none.

    Context is sampled from any position in a text. Labelled spans are also visited round-robin, so they are included
    even if they are rare or occur late in a long text.
    """

    def __init__(self, labelled_texts: Sequence[tuple[str, Sequence[Span]]], seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._words = sorted(
            {
                word
                for text, _ in labelled_texts
                for word in re.findall("[a-z]{2,12}", text)
            }
        )
        synthetic_text = " ".join(
            self._invented_word() + self._pick([""] * 12 + [*",.:"])
            for _ in range(3000)
        )
        texts = [
            *labelled_texts,
            *[(synthetic_text, [])] * (len(labelled_texts) // 3 + 1),
        ]
        self._texts = [
            (text, spans_to_tags(len(text), spans)) for text, spans in texts if text
        ]
        span_starts = [
            (text, tags, start)
            for text, tags in self._texts
            for start in np.flatnonzero(tags % 2).tolist()
        ]
        self._span_places = (
            cycle(self._random.sample(span_starts, len(span_starts)))
            if span_starts
            else None
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _invented_word(self) -> str:
        letters = (
            self._pick(_NON_ASCII_ALPHABETS)
            if self._chance(0.15)
            else string.ascii_lowercase + "aeiou" * 2
        )
        return self._any_case(
            "".join(self._random.choices(letters, k=self._random.randint(1, 9)))
        )

    def _any_case(self, text: str) -> str:
        return (
            self._pick([text.capitalize(), text.capitalize(), text.upper()])
            if self._chance(0.2)
            else text
        )

    def _filled(self, template: str) -> str:
        def fill_placeholder(match: re.Match) -> str:
            if match[0] == "~":
                return (
                    self._pick(self._words)
                    if self._words and self._chance(0.3)
                    else self._invented_word()
                )
            return str(self._pick(_PLACEHOLDER_VALUES[match[0]]))

        return re.sub(r"[#$^~]", fill_placeholder, template)

    def _disguised(self, *aliases: str) -> str:
        """Obfuscate a symbol as one of its ``aliases``, surrounded by spaces or brackets."""
        opening, closing = self._pick(_BRACKETS)
        space = self._pick(["", " "])
        alias = self._any_case(self._pick(aliases))
        return (
            f" {alias} "
            if self._chance(0.35)
            else space + opening + alias + closing + space
        )

    def _grouped(self, group_sizes: str, separators: str | list[str]) -> str:
        return self._pick(separators).join("#" * int(size) for size in group_sizes)

    def _email(self) -> str:
        at = "@" if self._chance(0.35) else self._disguised("at", "at", "at", "@")
        has_plain_dots = at.lower() != " at " and self._chance(
            0.8 if at == "@" else 0.3
        )
        dot = "." if has_plain_dots else self._disguised("dot", "dot", ".")
        if not has_plain_dots and "@" not in at and self._chance(0.7):
            dot = at.lower().replace("at", "dot")
        local_part = self._pick(_LOCAL_PARTS).replace(".", self._pick([".", dot]))
        return self._filled(
            local_part
            + at
            + f"{self._pick(_DOMAINS)}.{self._pick(_TOP_LEVEL_DOMAINS)}".replace(
                ".", dot
            )
        )

    def _ip(self) -> str:
        if self._chance(0.6):
            return self._filled(
                ("." if self._chance(0.4) else self._disguised("dot", ".")).join("^^^^")
            )
        groups = [self._pick(["2$$$", "2001", "fe80", "fd$$"])]
        groups += ["$" * self._pick([1, 2, 3, 4, 4, 4]) for _ in range(7)]
        if self._chance(0.6):
            groups[self._random.randint(1, 4) : self._random.randint(5, 7)] = [""]
        return self._any_case(self._filled(":".join(groups)))

    def _card(self) -> str:
        number = self._filled(
            self._pick("3456")
            + self._grouped(self._pick(_CARD_GROUPS), [*"  --./_", "", ""])[1:-1]
        )
        return number + str(
            -luhn_remainder([int(digit) for digit in number + "0" if digit.isdigit()])
            % 10
        )

    def _phone(self) -> str:
        if self._chance(0.35):
            number = self._grouped(self._pick(_INTERNATIONAL_GROUPS), [*"   --.", ""])
            return self._filled(
                self._pick(_COUNTRY_CODES) + self._pick([*"   -.", ""]) + number
            )
        separator = self._pick("  --.")
        if self._chance(0.5):
            area_code, subscriber_number = "###", self._grouped("34", separator + "-")
            trunk_prefix = self._pick(["", "", "", "1", "+1", "+#"])
        else:
            group_sizes = self._pick(_NATIONAL_GROUPS)
            trunk_prefix = ""
            area_code, subscriber_number = "0" + "#" * (
                int(group_sizes[0]) - 1
            ), self._grouped(group_sizes[1:], separator)
        area_prefix = self._pick(
            [area_code + separator] * 4
            + [f"({area_code}) ", f"({area_code}) ", f"({area_code})", f"{area_code}/"]
        )
        return self._filled(
            (trunk_prefix and trunk_prefix + separator)
            + area_prefix
            + subscriber_number
        )

    def _made_up(self) -> tuple[str, np.ndarray]:
        kind = self._pick(
            [*PII_KINDS, "email", "email", "phone", None, None, None, None]
        )
        prefix, suffix = self._pick(_AFFIXES)
        if kind in ("phone", None) and self._chance(0.2 if kind else 0.1):
            # Digits without separators are ambiguous, so only the preceding cue word determines the label.
            prefix = self._any_case(
                self._pick(_PHONE_CUES if kind else _NON_PHONE_CUES)
            ) + self._pick([" ", ": "])
            text = self._filled("#" * self._pick([10, 10, 11]))
        elif not kind and self._chance(0.05):
            text = " ".join(
                [self._filled("~")[: self._random.randint(1, 5)]]
                * self._random.randint(3, 30)
            )
        else:
            generators = {
                "email": self._email,
                "ip": self._ip,
                "card": self._card,
                "phone": self._phone,
            }
            text = (
                generators[kind]()
                if kind
                else self._filled(self._pick(_HARD_NEGATIVES))
            )
        spans = [Span(kind, len(prefix), len(prefix + text))] if kind else []
        return prefix + text + suffix, spans_to_tags(len(prefix + text + suffix), spans)

    def _context(self) -> tuple[str, np.ndarray]:
        """Sample a snippet of labelled text, usually a few words but occasionally longer, without splitting a span."""
        if self._span_places and self._chance(0.15):
            text, tags, end = next(self._span_places)
            start = max(end - self._random.randint(4, 24), 0)
        else:
            text, tags = self._pick(self._texts)
            start = self._random.randrange(len(text))
            end = min(
                start + self._random.randint(2, 300 if self._chance(0.08) else 30),
                len(text),
            )
        while start and tags[start] and not tags[start] % 2:
            start -= 1
        while end < len(text) and tags[end]:
            end += 1
        return text[start:end], tags[start:end]

    def window(self, width: int) -> tuple[str, np.ndarray]:
        """Return ``width`` characters of alternating context and synthetic items, with their tags. No item is truncated."""
        text, tags = "", []
        while len(text) < width:
            for part, part_tags in (self._context(), self._made_up()):
                if (
                    len(text) + len(part) <= width
                    or len(part) > width
                    or not part_tags.any()
                ):
                    separator = self._pick([" "] * 12 + ["\n", " at ", " " * 8])
                    text += part + separator
                    tags += [part_tags, np.full(len(separator), OUTSIDE_TAG, np.uint8)]
        return text[:width], np.concatenate(tags)[:width]
