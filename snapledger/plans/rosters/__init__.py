"""Lists, samples and exports of individual voters."""
