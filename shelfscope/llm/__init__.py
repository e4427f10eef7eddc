"""Preparing text corpora for language-model training: tokenising, filtering,
duplicate removal, benchmark decontamination, page text, and storage checks.

Every module holds DataFrame -> DataFrame operators; ``jobs`` applies them to
the corpus tables of a folder.
"""
