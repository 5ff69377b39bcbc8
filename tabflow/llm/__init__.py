"""Preparation of text corpora for training language models.

Each module holds one operator over DataFrames of documents or web pages and
the job that applies it to a folder of tables: main text of web pages
(``html_text``), equal-sized shards (``sharding``), near-duplicate groups
(``simhash``), credentials in text (``secret_scan``), source mixing
(``mixing``), quality rules (``quality``), language identification
(``language``), edit-tolerant fingerprints (``edit_fingerprint``), packing into
fixed-length token sequences (``packing``) and toxicity (``toxicity``).
"""
