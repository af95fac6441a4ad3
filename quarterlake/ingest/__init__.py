"""Mirror the publisher's folders and the population service into a landing area."""
