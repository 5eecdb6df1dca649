"""Operators that prepare text corpora for language-model training: deduplication, language and toxicity
scores, page text, chat formatting, token counts and encoding, and mixing of sources."""
