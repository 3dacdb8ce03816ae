"""Operators that turn a corpus of documents into training data for language models.

| Module | What it does |
| --- | --- |
| `quality` | Scores documents with two co-trained classifiers and filters out low-quality and abusive content. |
| `exact_dedup` | Finds exact duplicates, using a Bloom filter to avoid shuffling unique documents. |
| `simhash` | Clusters near-duplicates by the Hamming distance between their fingerprints. |
| `substring_dedup` | Removes passages that duplicate earlier text in the corpus. |
| `decontamination` | Detects verbatim or paraphrased benchmark items in documents. |
| `licences` | Identifies the licences declared in documents. |
| `personal_data` | Detects and redacts personal data (PII) and secrets. |
| `chat` | Applies a chat template to conversations and marks the spans to train on. |
| `packing` | Packs tokenised documents into fixed-length sequences. |
| `token_store` | Writes token IDs to binary shards and fetches them by document ID. |

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Unless documented
otherwise, they ignore all other columns, regardless of name. Null text is treated as an empty string.
"""
