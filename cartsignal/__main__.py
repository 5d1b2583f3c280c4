import sys

from cartsignal.cli import main

sys.exit(main())
