"""Configuration for the predefined queries and the corpus pipeline."""

from __future__ import annotations

from practice_marts.llm.mixing import Mix, cyclic_weights

# Each rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

TRAINING_MIX = Mix(cyclic_weights(3, 1, 2), epochs=1.5, max_epochs=2)
