"""Topic and keyword analysis: relationships between topics, topic reach and discovery of uncataloged themes."""
