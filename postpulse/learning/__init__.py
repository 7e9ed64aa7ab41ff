"""Models trained on posts and ratings. MLlib models have a fixed or validated size."""
