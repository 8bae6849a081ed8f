"""The similarity join used for all recommendations, from vector deduplication to ranked neighbor lists."""
