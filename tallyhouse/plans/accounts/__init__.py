"""Account jobs: change history and links between accounts."""
