"""Preparation of text corpora for training language models.

Each module holds one operator: near-duplicate and repeated-text removal, benchmark
decontamination, quality and language models, secret detection, host rules and
tokenisation. :mod:`aloft.llm.queries` applies them to the stored ``documents`` table.
"""
