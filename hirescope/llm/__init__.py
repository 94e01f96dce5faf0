"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns a DataFrame. Documents have an id
column and a text column; work inside tasks runs on whole Arrow batches with
numpy, and everything that crosses documents (counts, candidate pairs,
signatures) goes through Spark joins and aggregations.

* ``quality``      -- text statistics and a learned keep/drop verdict.
* ``neardup``      -- near-duplicate groups by weighted MinHash.
* ``secrets``      -- credentials by pattern and by character statistics.
* ``mixing``       -- document rates that bring domains to target shares.
* ``packing``      -- tokenised documents packed into training sequences.
* ``licenses``     -- licence phrases and licence texts inside documents.
* ``language``     -- language identification by code length.
* ``fingerprint``  -- Lempel-Ziv phrase signatures.
* ``passages``     -- passages repeated across documents.
* ``perplexity``   -- text probability under a small attention model.
* ``decontamination`` -- benchmark passages inside documents.
* ``centroids``    -- clusters of embedding vectors.
* ``negatives``    -- hard negatives of embedding vectors.
"""
