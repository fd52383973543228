"""Preparing text corpora for language-model training.

Each module holds one operator: ``quality`` (risk-controlled quality rules),
``simhash`` (near duplicates), ``main_text`` (article text of web pages),
``line_dedup`` (near-duplicate lines), ``exact_dedup``, ``mixing`` (sources to
target weights), ``token_files`` (token ids as ORC), ``url_filter``,
``packing`` (documents to fixed-length sequences), ``warc`` (seekable web
archives), ``clustering`` and ``vector_codes`` (embeddings) and ``chat``
(conversations as training text). ``reports`` applies them to a folder of
Parquet tables.
"""
