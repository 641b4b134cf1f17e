"""Jobs that publish posts to topics, and analyses of how duplicates affect tag counts."""
