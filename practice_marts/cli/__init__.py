"""Command-line interface for cron or any other scheduler: ``python -m practice_marts --help``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from practice_marts.cli.arguments import build_parser
from practice_marts.quality.validation import FailedChecksError
from practice_marts.session import build_session

log = logging.getLogger(__name__)
