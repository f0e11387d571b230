"""The rule book: the word lists and lure patterns that a team maintains as data."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Categories of manipulative wording supported by the content rules. A rule book supplies their patterns.
LURE_KINDS = (
    "financial_bait",
    "phishing_threat",
    "engagement_bait",
    "adult_or_leak_bait",
    "health_miracle",
    "prize_fee",
    "debt_relief",
    "urgency_bait",
    "fomo_trigger",
    "loss_aversion_trigger",
    "social_proof_trigger",
    "authority_impersonation",
    "wallet_verification",
    "trading_bot_bait",
    "market_manipulation",
    "political_mobilization",
)


class Lexicon(NamedTuple):
    """Lowercase ASCII word lists: call-to-action words, stopwords, and words too generic to identify a narrative."""

    call_to_action: tuple[str, ...]
    stopword: tuple[str, ...]
    weak: tuple[str, ...]


class LureGroup(NamedTuple):
    """Reporting metadata for one lure category. Psychological triggers have a ``trigger_rank``."""

    group_name: str
    reason_code: str
    reason_rank: int
    is_strong: bool
    trigger_rank: int | None


class LurePattern(NamedTuple):
    """A regex searched for in normalized text. Backreferences and lookaround are not supported."""

    pattern_id: int
    group_name: str
    pattern_regex: str


@dataclass(frozen=True)
class RuleBook:
    """All text-matching rules used in scoring, validated on construction before any job starts."""

    lexicon: Lexicon
    groups: tuple[LureGroup, ...]
    patterns: tuple[LurePattern, ...]

    def __post_init__(self) -> None:
        unknown_groups = {
            entry.group_name for entry in self.groups + self.patterns
        } - set(LURE_KINDS)
        if unknown_groups:
            raise ValueError(
                f"Unknown lure groups: {', '.join(sorted(unknown_groups))}"
            )
        if len({pattern.pattern_id for pattern in self.patterns}) < len(self.patterns):
            raise ValueError("Lure patterns must have distinct ids")
        for pattern in self.patterns:
            try:
                pc.match_substring_regex(pa.scalar(""), pattern.pattern_regex)
            except pa.ArrowInvalid as error:
                raise ValueError(
                    f"Lure pattern {pattern.pattern_id} cannot be used: {error}"
                ) from error

    @property
    def groups_by_rank(self) -> list[LureGroup]:
        """The lure groups, sorted by ``reason_rank``."""
        return sorted(self.groups, key=lambda group: group.reason_rank)

    @property
    def triggers(self) -> list[LureGroup]:
        """The psychological trigger groups, sorted by ``trigger_rank``."""
        trigger_groups = (
            group for group in self.groups if group.trigger_rank is not None
        )
        return sorted(trigger_groups, key=lambda group: group.trigger_rank)

    @property
    def strong_reasons(self) -> list[str]:
        """The reason codes that count as strong evidence."""
        return [group.reason_code for group in self.groups_by_rank if group.is_strong]
