"""Training-data operators: text corpora, web archives and embeddings at scale.

Each module holds one operator with a DataFrame interface of its own and a thin
``*_job(spark, tables_dir)`` function that applies it to the whole table:

  decontaminate  benchmark passages found inside documents
  sharding       a corpus cut into shards of near-equal size
  warc           web pages written to and read back from WARC archives
  language       language prediction of whole texts
  credentials    credentials and random-looking strings in texts
  bpe            byte-level BPE encoding and decoding
  privacy        personal data and the words that give it away
  quality        expected grade of documents, learned from ratings
  vectors        near-duplicate embeddings
  minhash        near-duplicate documents
"""
