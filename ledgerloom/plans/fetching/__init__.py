"""API request planning and response tracking."""
