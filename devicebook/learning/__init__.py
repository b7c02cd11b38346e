"""Models and rule proposals for user agents that the rules misclassify or fail to match."""
