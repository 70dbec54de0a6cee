"""Jobs that evaluate or improve detection using human reviews, and unsupervised learning jobs."""
