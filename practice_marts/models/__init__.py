"""The three models: cleansed sessions, their daily roll-up, and the lifetime summary."""

from practice_marts.models.cleansed import CLEANSED, cleanse
from practice_marts.models.daily import DAILY, roll_up_days
from practice_marts.models.declaration import Model
from practice_marts.models.summary import SUMMARY, summarize

MODELS = (CLEANSED, DAILY, SUMMARY)

__all__ = [
    "CLEANSED",
    "DAILY",
    "MODELS",
    "SUMMARY",
    "Model",
    "cleanse",
    "roll_up_days",
    "summarize",
]
