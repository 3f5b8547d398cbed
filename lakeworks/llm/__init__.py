"""Operators that prepare text corpora for language-model training."""

from lakeworks.session import ship_by_value

# Covers the submodules as well: their functions reach Python workers without an installed package.
ship_by_value(__name__)
