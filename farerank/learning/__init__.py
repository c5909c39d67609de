"""Learning to rank: distributed boosted trees, a linear baseline and imported ensembles."""
