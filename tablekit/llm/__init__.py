"""Operators for preparing language-model training data: near-duplicate
removal, toxicity grading, repeated-passage removal, sequence packing, main
text of web pages, document fingerprints, token totals, byte-pair encoding,
adaptive quality rules, compressed token files, tokenizer alignment, hash-tree manifests and ranked vocabularies.

Every operator takes and returns DataFrames.  ``queries`` holds one ready-made
job per operator over the tables ``documents``, ``pages`` and ``labels``.
"""
