"""Writers: the consolidated dataset, the key-ordered master table, usage logs
and an external SQL warehouse."""
