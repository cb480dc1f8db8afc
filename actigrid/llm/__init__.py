"""Operators that clean and mix large text corpora for language-model training."""
