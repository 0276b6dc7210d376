"""Fit clustering models on ``features`` vectors and score rows against them.

Spherical k-means uses MLlib. The other algorithms iterate over ``passes.VectorCache``, and each
module documents the MLlib limitation it works around.

Distances are squared Euclidean. Only models, whose size is clusters times buckets, are held in
memory or broadcast; rows always stay distributed.
"""
