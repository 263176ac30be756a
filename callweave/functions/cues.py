"""Cue phrases used by the offline, rule-based enrichment."""

from __future__ import annotations

from dataclasses import dataclass

Phrases = tuple[str, ...]
LabelRules = tuple[tuple[str, Phrases], ...]

CLAIM_DISPUTE = "Claim Dispute"
CLAIM_STATUS = "Claim Status"


@dataclass(frozen=True)
class CueConfig:
    """English cue phrases for motor insurance calls. Override any list to suit another call centre.

    Rules in ``intents`` and ``channels`` are evaluated in order, and the first match wins.
    """

    intents: LabelRules = (
        (CLAIM_DISPUTE, ("dispute",)),
        (CLAIM_STATUS, ("status",)),
        ("File Claim", ("file a claim", "collision", "accident")),
        ("Policy Renewal", ("renew", "renewal")),
    )
    default_intent: str = "General Inquiry"
    channels: LabelRules = (
        ("Email", ("email",)),
        ("SMS", ("text message", "sms")),
        ("Phone", ("call you", "phone")),
        ("Mail", ("letter",)),
    )
    default_channel: str = "Phone"
    call_to_action: Phrases = ("can you", "could you", "please")
    issue: Phrases = ("problem", "issue", "dispute", "accident", "not received")
    resolution: Phrases = (
        "resolved",
        "resolution",
        "approved",
        "review",
        "investigate",
    )
    promise: Phrases = (
        "i will",
        "i'll",
        "we will",
        "we'll",
        "you will",
        "you can expect",
    )
    purpose_verb: Phrases = ("calling",)
    purpose_link: Phrases = ("to", "about", "regarding")
    settled: Phrases = (
        "is resolved",
        "is approved",
        "is fixed",
        "been resolved",
        "been approved",
        "been fixed",
    )
    number_request: Phrases = ("policy number", "claim number")
    care: Phrases = ("understand", "sorry", "appreciate")
    closing: Phrases = ("good day", "feel free", "anything else")
    deadline: Phrases = ("within",)


DEFAULT_CUES = CueConfig()
