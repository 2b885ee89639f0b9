"""Audit entity resolution output against reviewed ground truth using Spark."""

from pairgauge.config import (
    DEFAULT_CONFIG,
    STANDARD_RULE,
    AuditConfig,
    ConfigError,
    MatchRule,
)
from pairgauge.operators.diff import diff_tables
from pairgauge.operators.fingerprints import with_fingerprint
from pairgauge.plans.audit.reconcile import reconcile
from pairgauge.plans.audit.records import RecordComparison
from pairgauge.plans.audit.validation import Audit, AuditNotRunError, StageCounts
from pairgauge.plans.pairs import pair_up

__all__ = [
    "DEFAULT_CONFIG",
    "STANDARD_RULE",
    "Audit",
    "AuditConfig",
    "AuditNotRunError",
    "ConfigError",
    "MatchRule",
    "RecordComparison",
    "StageCounts",
    "diff_tables",
    "pair_up",
    "reconcile",
    "with_fingerprint",
]
