"""Pure-Python reference implementations of the text functions, used to verify the Spark expressions."""

from __future__ import annotations

import random
import re
import unicodedata
import zlib
from collections.abc import Collection, Sequence

from lurescope.functions.links import TOP_LEVEL_DOMAINS

LINK_PATTERN = re.compile(
    rf"https?://|www\.|[a-z0-9.-]+\.(?:{TOP_LEVEL_DOMAINS})", re.IGNORECASE | re.ASCII
)

# Synthetic fragments of dirty text, chosen to produce boundary edge cases when concatenated.
TEXT_FRAGMENTS = [
    *"alpha beta gamma delta omega kappa sigma theta lambda zeta iota rho tau".split(),
    *"the and buy FREE click lol it's ab a".split(),
    *"http:// HTTPS:// www. WWW. .com .co .IT a.b example.org -.io x-y".split(),
    *"# @ #buy @dm$ $btc _ ' '' 7 2025 aaaaa AAaaa".split(),
    *'. . , , ; | / ! ? ... - : \\ " * {} ${x}'.split(),
    *"ß ẞ İ ı ſ K é e\u0301 ﬁ ™ № ½ … Ｆｕｌｌ 𝐁𝐨𝐥𝐝 ㎒ ． ， ＃ привет 日本 #日本 🔥 \u200b \ufeff \ue000 \ue005".split(),
    *[" "] * 30,
    *"\t\n\r\x0b\x1c\x1f\x85\xa0\u2003\u2028\u3000\x00",
]


def generate_dirty_texts(count: int, seed: int) -> list[str | None]:
    rng = random.Random(seed)
    lengths = (rng.choice([1, 2, 4, 10, 30, 120, 600]) for _ in range(count))
    return [
        None,
        "",
        " ",
        *("".join(rng.choices(TEXT_FRAGMENTS, k=length)) for length in lengths),
    ]


def fold_to_ascii(text: str) -> str:
    return "".join(
        char
        for char in unicodedata.normalize("NFKD", text.casefold().replace("ı", "i"))
        if ord(char) < 128
    )


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[\w']+",
        re.sub(r"[@#]\w+", " ", LINK_PATTERN.sub(" ", fold_to_ascii(text or ""))),
    )


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[\w$#@']+", fold_to_ascii(text or "").lower())


def keyword_entries(keywords: str | None) -> list[str]:
    return [
        " ".join(re.findall(r"[\w$#@']+", entry))
        for entry in re.split(r"[,;|/\n\t]", fold_to_ascii(keywords or ""))
    ]


def signature(terms: Sequence[str], stopwords: Collection[str], size: int) -> str:
    eligible = {term for term in terms if len(term) > 2} - set(stopwords)
    return "|".join(
        sorted(
            sorted(eligible, key=lambda term: (-terms.count(term), terms.index(term)))[
                :size
            ]
        )
    )


def feature_ids(text: str | None, stopwords: Collection[str]) -> set[int]:
    filtered_words = [
        word for word in words(text) if len(word) > 1 and word not in stopwords
    ]
    leading_words = filtered_words[:120]
    text_prefix = " ".join(filtered_words)[:600]
    features = [
        *(f"w:{word}" for word in leading_words),
        *(
            f"wb:{leading_words[end - 1]}_{leading_words[end]}"
            for end in range(1, len(leading_words))
        ),
        *(
            f"c{size}:{text_prefix[end - size : end]}"
            for size in (3, 4, 5)
            for end in range(size, len(text_prefix) + 1)
        ),
    ]
    return {zlib.crc32(feature.encode()) % 2**17 for feature in features}
