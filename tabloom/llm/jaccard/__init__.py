"""An exact Jaccard self-join on word shingles, using token-combination prefixes (Wang et al., 2016).

``census`` computes corpus-wide shingle frequencies, ``signatures`` builds join keys from each set's rarest shingles,
and ``join`` verifies and clusters the sets that share a key, delegating large candidate groups to ``blocks``.
"""

from tabloom.llm.jaccard.join import JaccardJoin, drop_near_duplicates, jaccard_join

__all__ = ["JaccardJoin", "drop_near_duplicates", "jaccard_join"]
