"""Jobs that process the activity log of visitor views, clicks and purchases."""
