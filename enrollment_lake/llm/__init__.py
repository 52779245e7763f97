"""Preparing text corpora for language-model training, as Spark jobs.

Archives (``warc``), tokenization (``piece_codec``, ``token_shards``), filtering
(``quality``, ``licenses``, ``decontamination``), deduplication (``shingle_join``,
``line_dedup``), language-model scoring (``backoff_lm``) and exact vector search
(``vector_topk``). ``jobs`` runs each of them over the tables of one folder.
"""
