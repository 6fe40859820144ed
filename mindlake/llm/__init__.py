"""Jobs that prepare text for training language models.

Each module holds one operator over plain DataFrames, and all but the last have a job
``name(spark, root)`` that applies it to a whole table under ``root``:

* ``mixing``       - copy documents so that sources reach target weights
* ``language``     - byte-level recurrent language identification
* ``repeats``      - removal of passages that earlier documents already hold
* ``url_rules``    - allow and block rules for URLs
* ``quality``      - quality rules as a ledger of failure bits
* ``jaccard``      - exact similarity join on word n-grams
* ``packing``      - fixed-length training sequences of related documents
* ``token_counts`` - token counts of a public tokenizer
* ``vectors``      - near-duplicate embeddings
* ``html_text``    - main text of web pages
* ``class_model``  - scores of texts by a class-based bigram model
* ``divergence``   - how sources of a language differ, by terms
* ``conversation_trie`` - the openings that conversations share

``words`` and ``components`` are their shared helpers.  Nothing else in the
library imports this package.
"""
