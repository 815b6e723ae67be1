"""Preparing text for language-model training: one module per operator.

``language`` identifies languages, ``quality`` judges documents by versioned
rules, ``simhash`` groups near-duplicates, ``surrogates`` replaces personal
data, ``packing`` fills training sequences, ``bpe`` encodes and decodes,
``warc`` writes and reads web archives, ``neighbours`` searches vectors,
``secrets`` and ``licenses`` scan texts, ``divergence`` compares the wording of
sources, ``repeats`` removes repeated passages and ``phrases`` finds collocations.
``jobs`` applies each to the tables of a folder.
"""
