"""Training-corpus operators: quality and toxicity scoring, deduplication,
packing, tokenisation, nearest neighbours, URL rules, page text extraction and
license scans.

Nothing outside this subpackage imports it. Each module holds one operator
with its general interface and, where one exists, the query over a data folder
that applies it with production parameters.
"""
