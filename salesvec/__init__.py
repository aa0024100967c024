"""Sales vectors on Spark.

Turns store sales, sales reps, products and segment rules into feature
vectors and text embeddings, keeps them in a namespaced vector table and
searches that table by cosine similarity.  Every job is a DataFrame plan.
"""

DIMENSION = 1536
METRIC = "cosine"
